with starts as (select station_id, start_ts, stockout_type from {{episodes}}),
nearest as (
    select e.station_id, start_ts, other_id as relief_station_id, distance_m,
           if(stockout_type = 'empty', bikes, docks) as available
    from (from starts join {{station_distances}} using (station_id)) e
    asof join {{in_scope_readings}} r on r.station_id = e.other_id and r.snapshot_ts <= e.start_ts
    where distance_m <= 500 and start_ts <= r.snapshot_ts + interval 15 minute and available > 0
    qualify row_number() over (partition by e.station_id, start_ts order by distance_m, other_id) = 1
)
select * from starts left join nearest using (station_id, start_ts)
