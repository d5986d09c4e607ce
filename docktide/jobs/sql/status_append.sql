select * exclude (row_id, received_at)
from (select * from raw_status union all by name select * from status_batch)
where snapshot_ts is not null and station_id is not null
qualify row_number() over (partition by snapshot_ts, station_id order by received_at nulls first, row_id) = 1
