select snapshot_ts, station_id, count(*) as n_rows,
       min(received_at) as first_received_at, max(received_at) as last_received_at
from status_batch
group by all
having n_rows > 1
