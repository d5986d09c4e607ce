select count(distinct snapshot_ts) as n_snapshots, min(snapshot_ts) as first_ts, max(snapshot_ts) as last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts) + 150000000) // 300000000 as n_expected
from raw_status
where snapshot_ts >= timestamptz '2026-09-08 12:00:00+00'
