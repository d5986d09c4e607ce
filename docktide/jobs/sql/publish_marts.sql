with hours as (
    select station_id, count(*) as n, sum(n_readings) as readings, sum(n_stockout) as stockouts
    from {{station_hour}} group by all
), runs as (
    select station_id, count(*) as n, sum(n_readings) as readings, sum(duration_min::decimal(12, 1)) as minutes
    from {{episodes}} group by all
)
select station_id, is_active, ifnull(hours.n, 0) as n_hours, ifnull(hours.readings, 0)::bigint as n_readings,
       ifnull(stockouts, 0)::bigint as n_stockout, ifnull(runs.n, 0) as n_episodes,
       ifnull(runs.readings, 0)::bigint as episode_readings, ifnull(minutes, 0)::double as episode_minutes
from {{dim_station}} left join hours using (station_id) left join runs using (station_id)
