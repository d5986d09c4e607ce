select snapshot_ts, station_id, active_slots, in_service, is_operating
from {{clean_readings}}
