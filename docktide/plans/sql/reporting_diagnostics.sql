select station_id, count(*) as n_readings, count(distinct last_reported) as n_states,
       avg(epoch_us(snapshot_ts) - epoch_us(last_reported)) / 60000000 as mean_delay_min,
       100 * count(*) filter (is_renting = 1) / n_readings as renting_pct,
       100 * count(*) filter (is_returning = 1) / n_readings as returning_pct
from raw_status
where snapshot_ts >= timestamptz '2026-09-08 12:00:00+00'
group by station_id
