select station_id, snapshot_ts, episode_no
from {{episode_readings}}
