select s.* exclude (updated_at),
       count(r.station_id) as n_readings,
       ifnull(max(r.bikes), 0) as max_bikes,
       ifnull(max(r.docks), 0) as max_docks,
       least(max_bikes, max_docks) > 0 as is_active
from {{clean_stations}} s
left join (select * from {{clean_readings}} where installed) r on r.station_id = s.station_id
group by s.station_id, station_code, station_name, latitude, longitude, capacity
