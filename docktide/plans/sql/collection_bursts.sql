with times as (
    select *, lag(snapshot_ts) over (partition by network_id order by snapshot_ts) as prev_ts
    from (select distinct network_id, snapshot_ts from raw_status join network_stations using (station_id))
), numbered as (
    select *, count(*) filter ((snapshot_ts <= prev_ts + interval 15 minute) is not true)
                  over (partition by network_id order by snapshot_ts) as burst_no
    from times
)
select network_id, burst_no, min(snapshot_ts) as first_ts, max(snapshot_ts) as last_ts, count(*) as n_snapshots,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 60000000 as span_min
from numbered
group by network_id, burst_no
