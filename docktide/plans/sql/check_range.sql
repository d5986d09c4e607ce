select snapshot_ts, station_id, column_name, bad_value
from raw_status
unpivot (bad_value for column_name in (num_bikes_total, num_bikes_mecha, num_bikes_ebike, num_docks_available))
where bad_value < 0
