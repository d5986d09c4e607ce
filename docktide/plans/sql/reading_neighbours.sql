select station_id, snapshot_ts, prev_ts, prev_stockout, next_ts
from {{episode_readings}}
