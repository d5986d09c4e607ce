-- The stations that zones are made of, with their usual type of stock-out.
select station_id, if(count(*) filter (is_empty) > count(*) filter (is_full), 'empty', 'full') as stockout_type
from {{in_scope_readings}}
where snapshot_ts >= timestamptz '2026-09-08 12:00:00+00'
group by station_id
having 10 * count(*) filter (is_stockout) >= count(*)
