-- The bikes and docks from which the night's transfers are planned.
select station_id, arg_max(bikes, snapshot_ts) as bikes, arg_max(docks, snapshot_ts) as docks
from {{in_scope_readings}}
where snapshot_ts between timestamptz '2026-09-10 23:45:00+00' and timestamptz '2026-09-11 00:00:00+00'
group by station_id
