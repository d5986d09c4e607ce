select station_id, station_name,
       case when is_active is null then 'unknown' when count(snapshot_ts) = 0 then 'unobserved'
            when d.n_readings = 0 then 'never_installed' when max_bikes <= 0 then 'never_supplied'
            when max_docks <= 0 then 'never_a_free_dock' else 'never_operating' end as reason,
       count(snapshot_ts) as n_readings, max(snapshot_ts) as latest_ts
from {{dim_station}} d full join raw_status using (station_id)
where station_id not in (select station_id from {{in_scope_readings}})
group by station_id, station_name, is_active, d.n_readings, max_bikes, max_docks
