-- The held-out examples of the stock-out forecast, with their outcome.
with hours as (from {{station_hour}})
select h.station_id, h.hour_ts, max(later.n_stockout) > 0 as fell_out
from (select *, hour_ts + to_hours(unnest([1, 2])) as later_ts from hours) h
join hours later on later.station_id = h.station_id and later.hour_ts = h.later_ts
where h.n_stockout = 0 and h.hour_ts >= timestamptz '2026-09-11 00:00:00+00'
group by all
