-- Every delay of each network in seconds, of which the approximate quantiles are taken.
select network_id, list((epoch_us(snapshot_ts) - epoch_us(last_reported)) / 1e6) as delays_s
from raw_status join network_stations using (station_id)
where last_reported is not null
group by network_id
