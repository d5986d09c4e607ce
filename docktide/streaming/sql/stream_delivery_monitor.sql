with judged as (
    select *, snapshot_ts is null or station_id is null as rejected,
           not rejected and row_number() over (partition by snapshot_ts, station_id order by received_at) = 1
               as is_first
    from status_batch
)
select time_bucket(interval 5 minute, received_at) as slot_ts, count(*) as n_rows,
       count(*) filter (rejected) as n_rejected, count(*) filter (is_first) as n_first,
       n_rows - n_rejected - n_first as n_replayed,
       count(*) filter (is_first and received_at > snapshot_ts + interval 15 minute) as n_late
from judged
group by slot_ts
