select poll_id, network_id, fetched_at, snapshot_ts
from {{feed_documents}}
where feed = 'status'
