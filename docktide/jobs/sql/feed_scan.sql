select poll_id, doc is not null as is_json, len(stations)::int as n_entries, snapshot_ts,
       (epoch_us(fetched_at) - epoch_us(snapshot_ts)) / 1000000 as lag_s
from {{feed_documents}}
where feed = 'status'
