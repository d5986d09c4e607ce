select table_name, time::date as utc_date, count(*) as n_rows, count(distinct station_id) as n_stations,
       min(time) as first_ts, max(time) as last_ts
from (
    select 'raw_status' as table_name, station_id, snapshot_ts as time from raw_status
    union all select 'raw_info', station_id, loaded_at from raw_info
)
group by all
