select station_id, hour_ts, station_name, latitude, longitude, capacity, n_readings, empty_pct, full_pct, stockout_pct
from {{station_hour}} join {{clean_stations}} using (station_id)
