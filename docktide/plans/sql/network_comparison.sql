select network_id, local_hour, network_name, count(distinct station_id) as n_stations, count(*) as n_readings,
       100 * avg(is_empty::int) as empty_pct, 100 * avg(is_full::int) as full_pct
from {{local_readings}}
group by all
