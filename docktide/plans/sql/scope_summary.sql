select count(*) as n_stations,
       count(*) filter (is_active) as n_retained,
       count(*) filter (station_id in (select station_id from raw_status where is_renting <> 1 or is_returning <> 1))
           as n_out_of_service,
       count(*) filter (n_readings > 0 and max_bikes <= 0) as n_never_supplied,
       count(*) filter (n_readings = 0) as n_unobserved,
       (select count(distinct station_id) from raw_status anti join raw_info using (station_id)) as n_unknown
from {{dim_station}}
