select station_id, station_code, name, lat, lon, capacity, ifnull(received_at, loaded_at) as loaded_at
from (select * from raw_info union all by name select * from info_batch)
where station_id is not null
qualify row_number() over (partition by station_id order by received_at desc nulls last, row_id desc) = 1
