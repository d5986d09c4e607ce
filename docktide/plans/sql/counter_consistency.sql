select station_id, count(*) as n_readings,
       count(*) filter (num_bikes_mecha::bigint + num_bikes_ebike <> num_bikes_total) as n_split_mismatch,
       avg(slots) filter (slots > 0) as avg_active_slots,
       capacity,
       if(capacity is null, null, count(*) filter (slots > capacity)) as n_over_capacity,
       if(capacity is null, null, count(*) filter (slots > 0 and slots < capacity)) as n_under_capacity
from (select *, ifnull(num_bikes_total, 0)::bigint + ifnull(num_docks_available, 0) as slots from raw_status)
left join raw_info using (station_id)
group by station_id, capacity
