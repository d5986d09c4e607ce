-- The held-out examples of the bikes forecast, with their outcome.
with hours as (from {{station_hour}})
select h.station_id, h.hour_ts, h.avg_bikes as current_bikes, later.avg_bikes as actual_bikes
from hours h
join hours later on later.station_id = h.station_id and later.hour_ts = h.hour_ts + interval 2 hour
where h.hour_ts >= timestamptz '2026-09-11 00:00:00+00'
