with openers as (
    select *, ifnull(received_at, loaded_at) as valid_from
    from (select * from raw_info union all by name select distinct * from info_batch)
    where station_id is not null
    window w as (partition by station_id order by received_at nulls first, row_id)
    qualify row_number() over w = 1
        or station_code is distinct from lag(station_code) over w or name is distinct from lag(name) over w
        or lat is distinct from lag(lat) over w or lon is distinct from lag(lon) over w
        or capacity is distinct from lag(capacity) over w
)
select station_id, (row_number() over w)::int as version_no, station_code, name, lat, lon, capacity, valid_from,
       lead(valid_from) over w as valid_to
from openers
window w as (partition by station_id order by received_at nulls first, row_id)
