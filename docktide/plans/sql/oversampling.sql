select count(*) as n_readings, count(distinct (station_id, last_reported)) as n_states,
       (200 * n_readings + n_states) // nullif(2 * n_states, 0) / 100 as factor
from {{clean_readings}}
where is_operating and snapshot_ts >= timestamptz '2026-09-08 12:00:00+00'
