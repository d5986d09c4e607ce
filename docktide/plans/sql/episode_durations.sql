select stockout_type, count(*) as n_episodes,
       (2 * sum(tenths) + n_episodes) // (2 * n_episodes) / 10 as mean_min,
       ceil(median(tenths)) / 10 as median_min,
       max(tenths) / 10 as max_min
from (select *, round(10 * duration_min)::bigint as tenths from {{episodes}})
where start_ts >= timestamptz '2026-09-08 12:00:00+00'
group by stockout_type
