with marked as (
    select is_stockout, row_number() over (partition by station_id, last_reported order by snapshot_ts) = 1 as opens
    from {{in_scope_readings}}
    where snapshot_ts >= timestamptz '2026-09-08 12:00:00+00'
), thousandths as (
    select count(*) as n_readings, count(*) filter (opens) as n_states,
           (200000 * count(*) filter (is_stockout) + n_readings) // nullif(2 * n_readings, 0) as by_reading,
           (200000 * count(*) filter (is_stockout and opens) + n_states) // nullif(2 * n_states, 0) as by_state
    from marked
)
select n_readings, n_states, by_reading / 1000 as per_reading_pct, by_state / 1000 as per_state_pct,
       (by_state - by_reading) / 1000 as gap_pts
from thousandths
