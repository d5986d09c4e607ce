select station_name, count(*) as n_hours,
       (sum(s) + 5 * n_hours) // (10 * n_hours) / 10 as stockout_pct,
       (sum(e) + 5 * n_hours) // (10 * n_hours) / 10 as empty_pct,
       (sum(f) + 5 * n_hours) // (10 * n_hours) / 10 as full_pct
from {{reported_hours}}
group by station_name
having n_hours >= 10
