select poll_id, count(*) filter (reason is null) = 2 as loaded,
       max(fetched_at) filter (feed = 'status') as polled_at, max(fetched_at) filter (feed = 'info') as info_at,
       if(loaded, max(d.snapshot_ts) filter (feed = 'status'), null) as snapshot_ts
from {{feed_documents}} d
group by poll_id
