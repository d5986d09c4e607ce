select as_of, latest_ts, (epoch_us(as_of) - epoch_us(latest_ts)) / 1000000 as age_s,
       case when age_s <= 3 * 3600 then 'pass' when age_s <= 12 * 3600 then 'warn' else 'error' end as status
from (
    select max(snapshot_ts) as latest_ts,
           unnest(['2026-09-12 02:00:00+00', '2026-09-12 06:00:00+00', '2026-09-12 14:00:00+00'])::timestamptz as as_of
    from raw_status
)
