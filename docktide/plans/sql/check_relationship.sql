select table_name, station_id, count(*) as n_rows, min(snapshot_ts) as first_ts, max(snapshot_ts) as last_ts
from (
    select 'raw_status' as table_name, station_id, snapshot_ts from raw_status
    union all select 'status_batch', station_id, snapshot_ts from status_batch
) anti join raw_info using (station_id)
where station_id is not null
group by all
