select network_id, snapshot_ts::date as utc_date,
       count(distinct time_bucket(interval 5 minute, snapshot_ts)) as n_slots, 100 * n_slots / 288 as coverage_pct,
       count(distinct station_id) as n_stations, count(*) as n_readings
from raw_status join network_stations using (station_id)
group by network_id, utc_date
