select count(*) as n_readings,
       (20000 * count(*) filter (is_empty) + n_readings) // nullif(2 * n_readings, 0) / 100 as empty_pct,
       (20000 * count(*) filter (is_full) + n_readings) // nullif(2 * n_readings, 0) / 100 as full_pct,
       (20000 * count(*) filter (is_stockout) + n_readings) // nullif(2 * n_readings, 0) / 100 as stockout_pct
from {{in_scope_readings}}
where snapshot_ts >= timestamptz '2026-09-08 12:00:00+00'
