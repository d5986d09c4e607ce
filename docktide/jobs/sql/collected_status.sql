-- The status table after all polls, with the poll that brought each new row.
select *
from (
    select * from raw_status
    union all by name
    select f.*, polled_at from {{status_flatten}} f join {{poll_verdicts}} using (poll_id) where loaded
)
qualify row_number() over (partition by snapshot_ts, station_id order by polled_at nulls first, poll_id, entry_no) = 1
