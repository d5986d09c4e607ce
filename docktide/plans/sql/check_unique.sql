select *, count(*) as n_rows
from (
    select 'info_batch' as table_name, 'station_id' as column_name, station_id as repeated_value from info_batch
    union all select 'raw_info', 'station_id', station_id from raw_info
    union all select 'raw_info', 'station_code', station_code from raw_info
    union all select 'raw_info', 'name', trim(name, ' ') from raw_info
)
where repeated_value is not null
group by all
having n_rows > 1
