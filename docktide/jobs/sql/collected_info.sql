-- The information table after all polls.
select *
from (
    select * from raw_info
    union all by name
    select f.*, polled_at, info_at as loaded_at
    from {{info_flatten}} f join {{poll_verdicts}} using (poll_id) where loaded
)
qualify row_number() over (partition by station_id order by polled_at desc nulls last, poll_id desc, entry_no desc) = 1
