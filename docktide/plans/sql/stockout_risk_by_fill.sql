with ahead as (
    select *, count(*) over w as n_later,
           arg_min(if(is_empty, 'empty', 'full'), snapshot_ts) filter (is_stockout) over w as outcome
    from {{in_scope_readings}}
    window w as (partition by station_id order by epoch_us(snapshot_ts)
                 range between 1 following and 7200000000 following)
)
select hour(snapshot_ts)::int as hour_of_day, (10 * bikes::bigint // (bikes::bigint + docks))::int as fill_decile,
       count(*) as n_cases, count(*) filter (outcome = 'empty') as n_to_empty,
       count(*) filter (outcome = 'full') as n_to_full, 100 * count(outcome) / count(*) as risk_pct
from ahead
where bikes > 0 and docks > 0 and n_later > 0
group by all
