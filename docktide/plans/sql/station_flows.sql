with steps as (
    select station_id, snapshot_ts, bikes::bigint - lag(bikes) over w as change
    from {{in_scope_readings}}
    window w as (partition by station_id order by snapshot_ts)
    qualify snapshot_ts <= lag(snapshot_ts) over w + interval 15 minute
)
select station_id, hour(snapshot_ts)::int as hour_of_day, count(*) as n_steps,
       sum(if(change > 0, change, 0))::bigint as bikes_in, sum(if(change < 0, -change, 0))::bigint as bikes_out,
       bikes_in - bikes_out as net_flow
from steps
group by station_id, hour_of_day
