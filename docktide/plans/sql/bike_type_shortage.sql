select station_id, snapshot_ts::date as utc_date, count(*) as n_readings,
       100 * avg((num_bikes_ebike = 0)::int) as no_ebike_pct,
       100 * avg((num_bikes_mecha = 0)::int) as no_mechanical_pct,
       avg(num_bikes_ebike) as avg_ebikes, avg(num_bikes_mecha) as avg_mechanical
from {{in_scope_readings}} join raw_status using (snapshot_ts, station_id)
where bikes > 0 and num_bikes_mecha is not null and num_bikes_ebike is not null
group by all
