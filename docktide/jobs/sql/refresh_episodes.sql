with loaded as (from {{status_append}}),
before as (select * exclude (episode_no) from {{episodes}}),
after as (with raw_status as (from loaded) select * exclude (episode_no) from {{episodes}})
select station_id, start_ts, change_type, stockout_type, end_ts, n_readings, duration_min
from (
    select *, 'insert' as change_type from after anti join before using (station_id, start_ts)
    union all select *, 'delete' from before anti join after using (station_id, start_ts)
    union all select *, 'update' from (from after except from before) semi join before using (station_id, start_ts)
)
