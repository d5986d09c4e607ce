-- The stations that have a usable position.
select station_id, lat, lon
from raw_info
where abs(lat) <= 90 and abs(lon) <= 180 and (lat <> 0 or lon <> 0)
