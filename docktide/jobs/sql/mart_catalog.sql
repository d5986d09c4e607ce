with loaded_status as (from {{status_append}}), loaded_info as (from {{info_upsert}})
from (
    with raw_status as (from loaded_status), raw_info as (from loaded_info), counted as (
        select 'raw_status' as table_name, null::varchar as depends_on, count(*) as n_rows, count(columns(*)) from raw_status
        union all by name
        select 'raw_info' as table_name, count(*) as n_rows, count(columns(*)) from raw_info
        union all by name
        select 'clean_readings' as table_name, 'raw_status' as depends_on, count(*) as n_rows, count(columns(*))
        from {{clean_readings}}
        union all by name
        select 'clean_stations' as table_name, 'raw_info' as depends_on, count(*) as n_rows, count(columns(*))
        from {{clean_stations}}
        union all by name
        select 'dim_station' as table_name, 'clean_readings,clean_stations' as depends_on, count(*) as n_rows, count(columns(*))
        from {{dim_station}}
        union all by name
        select 'station_hour' as table_name, 'clean_readings,dim_station' as depends_on, count(*) as n_rows, count(columns(*))
        from {{station_hour}}
        union all by name
        select 'episodes' as table_name, 'clean_readings,dim_station' as depends_on, count(*) as n_rows, count(columns(*))
        from {{episodes}}
    )
    select table_name, column_name, n_rows, n_rows - n_values as n_nulls, depends_on
    from counted unpivot (n_values for column_name in (columns(* exclude (table_name, depends_on, n_rows))))
)
