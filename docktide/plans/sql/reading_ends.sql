select station_id, snapshot_ts, row_end_ts
from {{episode_readings}}
