select snapshot_ts, station_id, is_empty, is_full, is_stockout
from {{clean_readings}}
