with tested as (
    select table_name, count(*) filter (not passed) as failed from {{quality_report}} group by all
), tables (table_name, size, upstream) as (
    select 'raw_status', count(*), []::varchar[] from raw_status
    union all select 'raw_info', count(*), [] from raw_info
    union all select 'clean_readings', count(*), ['raw_status'] from raw_status
    union all select 'clean_stations', count(*), ['raw_info'] from raw_info
    union all select 'dim_station', count(*),
        ['raw_status', 'raw_info', 'clean_readings', 'clean_stations'] from raw_info
    union all select 'station_hour', count(*),
        ['raw_status', 'raw_info', 'clean_readings', 'clean_stations', 'dim_station'] from {{station_hour}}
    union all select 'episodes', count(*),
        ['raw_status', 'raw_info', 'clean_readings', 'clean_stations', 'dim_station'] from {{episodes}}
), judged as (
    select *, exists (select 1 from tested u where u.failed > 0 and list_contains(upstream, u.table_name)) as skipped
    from tables join tested using (table_name)
)
select table_name, if(skipped, 'skipped', if(failed > 0, 'fail', 'pass')) as outcome,
       if(skipped, null, size) as n_rows, if(skipped, null, failed) as failed_checks,
       if(table_name = 'raw_status', (select arg_min(status, as_of) from {{source_freshness}}), null) as freshness
from judged
