select hour_of_day, count(distinct hour_ts) as n_hours,
       (2 * sum(e) + count(*)) // (2 * count(*)) / 100 as empty_pct,
       (2 * sum(f) + count(*)) // (2 * count(*)) / 100 as full_pct
from {{reported_hours}}
group by hour_of_day
