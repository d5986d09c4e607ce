select *, count(*) as n_rows
from (
    select 'status_batch' as table_name, 'snapshot_ts' as column_name, row_id, received_at
    from status_batch where snapshot_ts is null
    union all select 'status_batch', 'station_id', row_id, received_at from status_batch where station_id is null
    union all select 'info_batch', 'station_id', row_id, received_at from info_batch where station_id is null
    union all select 'info_batch', 'name', row_id, received_at from info_batch where name is null
)
group by all
