with facts as (
    select station_id, station_id as observed, hour_ts::date as utc_date, n_readings as n, n_empty, n_full
    from {{station_hour}}
    union all by name
    select station_id, start_ts::date as utc_date, duration_min::decimal(12, 1) as minutes
    from {{episodes}}
)
select ['network_day', 'network', 'day', 'total'][grouping(network_id, utc_date) + 1] as grain,
       network_id, utc_date, count(distinct observed) as n_stations, sum(n)::bigint as n_readings,
       100 * sum(n_empty) / sum(n) as empty_pct, 100 * sum(n_full) / sum(n) as full_pct,
       count(minutes) as n_episodes, ifnull(sum(minutes), 0)::double as episode_minutes
from facts left join network_stations using (station_id)
group by cube (network_id, utc_date)
having n_stations > 0
