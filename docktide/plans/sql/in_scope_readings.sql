select snapshot_ts, station_id, bikes, docks, last_reported, is_empty, is_full, is_stockout
from {{clean_readings}}
where is_operating and station_id in (select station_id from {{dim_station}} where is_active)
