select station_id, station_code, trim(name, ' ') as station_name, lat as latitude, lon as longitude, capacity,
       loaded_at as updated_at
from raw_info
