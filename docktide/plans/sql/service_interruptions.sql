with judged as (
    select station_id, snapshot_ts, lag(snapshot_ts) over w as prev_ts, lead(snapshot_ts) over w as next_ts,
           lag(is_operating is not true) over w as prev_down,
           case when installed is not true then 'not_installed' when renting is not true then 'not_renting'
                when accepts_returns is not true then 'not_returning' when not in_service then 'no_slots' end as why
    from {{clean_readings}}
    window w as (partition by station_id order by snapshot_ts)
), numbered as (
    select *, (next_ts <= snapshot_ts + interval 15 minute) is true as followed,
           count(*) filter ((prev_down and snapshot_ts <= prev_ts + interval 15 minute) is not true)
               over (partition by station_id order by snapshot_ts) as run
    from judged
    where why is not null
)
select station_id, min(snapshot_ts) as start_ts,
       arg_max(if(followed, next_ts, snapshot_ts + interval 5 minute), snapshot_ts) as end_ts,
       arg_min(why, snapshot_ts) as cause, count(*) as n_readings, arg_max(followed, snapshot_ts) as restored
from numbered
group by station_id, run
