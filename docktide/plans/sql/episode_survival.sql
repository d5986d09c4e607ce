with readings as (from {{episode_readings}}),
seen as (
    select e.stockout_type, e.duration_min::decimal(12, 1) as duration_min, closer.station_id is not null as recovered
    from {{episodes}} e
    join readings opener on opener.station_id = e.station_id and opener.snapshot_ts = e.start_ts
    left join readings closer on closer.station_id = e.station_id and closer.snapshot_ts = e.end_ts
    where opener.prev_ts + interval 15 minute >= e.start_ts
), steps as (
    select stockout_type, duration_min,
           (sum(count(*)) over (partition by stockout_type order by duration_min desc))::bigint as n_at_risk,
           count(*) filter (recovered) as n_recovered, count(*) filter (not recovered) as n_censored
    from seen
    group by stockout_type, duration_min
)
select *, product(1 - n_recovered / n_at_risk) over (partition by stockout_type order by duration_min) as survival
from steps
