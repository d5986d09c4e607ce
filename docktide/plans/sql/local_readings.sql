-- The in-scope readings of the reporting period, with their network and the hour on its clocks.
select r.*, network_id, network_name,
       hour(timezone(if(time_zone in (select name from pg_timezone_names()), time_zone, 'UTC'), snapshot_ts))::int
           as local_hour
from {{in_scope_readings}} r join network_stations using (station_id) join networks using (network_id)
where snapshot_ts >= timestamptz '2026-09-08 12:00:00+00'
