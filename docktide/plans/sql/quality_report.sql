with clean_readings as (from {{clean_readings}}), clean_stations as (from {{clean_stations}}),
     dim_station as (from {{dim_station}}), station_hour as (from {{station_hour}}), episodes as (from {{episodes}}),
outcomes (table_name, check_name, column_name, failures) as (
    select 'raw_status', 'not_null', 'snapshot_ts', count(*) from raw_status where snapshot_ts is null
    union all select 'raw_status', 'not_null', 'station_id', count(*) from raw_status where station_id is null
    union all select 'raw_info', 'not_null', 'station_id', count(*) from raw_info where station_id is null
    union all select 'raw_info', 'unique', 'station_id', count(*)
        from (select 1 from raw_info group by station_id having count(station_id) > 1)
    union all select 'clean_readings', 'not_null', 'snapshot_ts', count(*) from clean_readings where snapshot_ts is null
    union all select 'clean_readings', 'not_null', 'station_id', count(*) from clean_readings where station_id is null
    union all select 'clean_readings', 'accepted_range', 'bikes', count(*) from clean_readings where bikes < 0
    union all select 'clean_stations', 'not_null', 'station_id', count(*) from clean_stations where station_id is null
    union all select 'clean_stations', 'not_null', 'station_name', count(*)
        from clean_stations where station_name is null
    union all select 'clean_stations', 'unique', 'station_id', count(*)
        from (select 1 from clean_stations group by station_id having count(station_id) > 1)
    union all select 'dim_station', 'not_null', 'station_id', count(*) from dim_station where station_id is null
    union all select 'dim_station', 'not_null', 'station_name', count(*) from dim_station where station_name is null
    union all select 'dim_station', 'unique', 'station_id', count(*)
        from (select 1 from dim_station group by station_id having count(station_id) > 1)
    union all select 'station_hour', 'not_null', 'station_id', count(*) from station_hour where station_id is null
    union all select 'station_hour', 'not_null', 'hour_ts', count(*) from station_hour where hour_ts is null
    union all select 'station_hour', 'unique_combination', 'station_id,hour_ts', count(*)
        from (select 1 from station_hour group by station_id, hour_ts having count(*) > 1)
    union all select 'station_hour', 'relationships', 'station_id', count(station_id)
        from station_hour anti join dim_station using (station_id)
    union all select 'station_hour', 'accepted_range', 'empty_pct', count(*)
        from station_hour where empty_pct not between 0 and 100
    union all select 'station_hour', 'accepted_range', 'full_pct', count(*)
        from station_hour where full_pct not between 0 and 100
    union all select 'station_hour', 'accepted_range', 'stockout_pct', count(*)
        from station_hour where stockout_pct not between 0 and 100
    union all select 'episodes', 'not_null', 'station_id', count(*) from episodes where station_id is null
    union all select 'episodes', 'accepted_values', 'stockout_type', count(*)
        from episodes where stockout_type not in ('empty', 'full')
    union all select 'episodes', 'accepted_range', 'duration_min', count(*) from episodes where duration_min < 0
)
select *, failures = 0 as passed from outcomes
