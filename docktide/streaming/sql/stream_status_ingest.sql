select f.* exclude (poll_id, entry_no)
from {{status_flatten}} f join status_docs using (poll_id)
qualify row_number() over (partition by snapshot_ts, station_id order by fetched_at, poll_id, entry_no) = 1
