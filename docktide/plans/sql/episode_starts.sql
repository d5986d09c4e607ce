select station_id, snapshot_ts, stockout_type, is_start
from {{episode_readings}}
