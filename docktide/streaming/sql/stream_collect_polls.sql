select station_id, count(snapshot_ts) as n_readings, max(snapshot_ts) as latest_ts,
       sum(num_bikes_total)::bigint as bikes_sum, name, capacity, loaded_at
from {{collected_status}} full join {{collected_info}} using (station_id)
group by all
