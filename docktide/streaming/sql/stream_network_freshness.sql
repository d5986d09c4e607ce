select network_id, count(snapshot_ts) as n_readings, max(snapshot_ts) as latest_ts,
       (epoch_us(timestamptz '2026-09-12 02:00:00+00') - epoch_us(latest_ts)) / 1000000 as age_s,
       case when age_s <= 3 * 3600 then 'pass' when age_s <= 12 * 3600 then 'warn' else 'error' end as status
from networks left join network_stations using (network_id) left join raw_status using (station_id)
group by network_id
