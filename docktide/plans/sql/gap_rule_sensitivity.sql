with ruled as (
    select *, unnest(['10', '15', '30', '60', 'none']) as gap_rule,
           unnest([10, 15, 30, 60, 10000000000]) * 60000000 as gap
    from {{episode_readings}}
    where stockout_type is not null
), numbered as (
    select *, if(epoch_us(next_ts) - epoch_us(snapshot_ts) <= gap, next_ts, snapshot_ts + interval 5 minute) as until,
           count(*) filter ((prev_stockout and epoch_us(snapshot_ts) - epoch_us(prev_ts) <= gap) is not true)
               over (partition by gap_rule, station_id order by snapshot_ts) as run
    from ruled
), runs as (
    select gap_rule, max(stockout_type) as stockout_type,
           (epoch_us(max(until)) - epoch_us(min(snapshot_ts)) + 3000000) // 6000000 as tenths
    from numbered
    group by gap_rule, station_id, run
    having min(snapshot_ts) >= timestamptz '2026-09-08 12:00:00+00'
)
select gap_rule, stockout_type, count(*) as n_episodes,
       (2 * sum(tenths) + n_episodes) // (2 * n_episodes) / 10 as mean_min,
       ceil(median(tenths)) / 10 as median_min, max(tenths) / 10 as max_min
from runs
group by gap_rule, stockout_type
