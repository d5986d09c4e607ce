select station_id, station_code, name, lat, lon, capacity, ifnull(fetched_at, loaded_at) as loaded_at
from (
    select * from raw_info
    union all by name
    select f.*, fetched_at from {{info_flatten}} f join info_docs using (poll_id)
)
qualify row_number() over (partition by station_id order by fetched_at desc nulls last, poll_id desc, entry_no desc) = 1
