select network_id, tick_ts,
       count(*) filter (stockout_type = 'empty') as n_empty, count(*) filter (stockout_type = 'full') as n_full
from (select *, unnest(range(date_trunc('hour', start_ts), end_ts, interval 5 minute)) as tick_ts from {{episodes}})
join network_stations using (station_id)
where tick_ts >= start_ts
group by all
