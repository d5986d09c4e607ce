with stored as (from {{collected_status}}), flat as (from {{status_flatten}})
select poll_id, loaded, snapshot_ts,
       (select count(*) from flat where p.loaded and flat.poll_id = p.poll_id) as rows_read,
       (select count(*) from stored where stored.poll_id = p.poll_id) as rows_added,
       (select count(*) from stored where stored.snapshot_ts = p.snapshot_ts) as rows_stored
from {{poll_verdicts}} p
