-- Rounding is done on integers: (2n + d) // 2d is n / d with halves rounded up.
with sums as (
    select station_id, date_trunc('hour', snapshot_ts) as hour_ts, count(*) as n,
           count(distinct last_reported) as n_states, sum(bikes) as b, sum(docks) as d,
           count(*) filter (is_empty) as e, count(*) filter (is_full) as f, count(*) filter (is_stockout) as s
    from {{in_scope_readings}}
    group by all
)
select station_id, hour_ts, n as n_readings, n_states,
       sign(b) * ((200 * abs(b) + n) // (2 * n)) / 100 as avg_bikes,
       sign(d) * ((200 * abs(d) + n) // (2 * n)) / 100 as avg_docks,
       e as n_empty, f as n_full, s as n_stockout,
       (20000 * e + n) // (2 * n) / 100 as empty_pct,
       (20000 * f + n) // (2 * n) / 100 as full_pct,
       (20000 * s + n) // (2 * n) / 100 as stockout_pct
from sums
