-- The station-hours of the reporting period, with their rates as whole hundredths.
select station_id, station_name, hour_ts, hour(hour_ts)::int as hour_of_day,
       round(100 * stockout_pct)::bigint as s, round(100 * empty_pct)::bigint as e, round(100 * full_pct)::bigint as f
from {{station_hour}} join {{clean_stations}} using (station_id)
where hour_ts >= timestamptz '2026-09-08 12:00:00+00'
