select station_id, snapshot_ts as last_seen_ts,
       lead(snapshot_ts) over (partition by station_id order by snapshot_ts) as resumed_ts,
       (epoch_us(ifnull(resumed_ts, timestamptz '2026-09-12 02:00:00+00')) - epoch_us(snapshot_ts)) / 3600000000
           as silence_h,
       if(silence_h > 12, 'error', 'warn') as status
from raw_status
where snapshot_ts <= timestamptz '2026-09-12 02:00:00+00'
qualify silence_h > 3
