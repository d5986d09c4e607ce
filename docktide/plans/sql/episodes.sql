select station_id, episode_no,
       if(bool_or(r.stockout_type = 'full'), 'full', 'empty') as stockout_type,
       min(snapshot_ts) as start_ts, arg_max(row_end_ts, snapshot_ts) as end_ts, count(*) as n_readings,
       (epoch_us(end_ts) - epoch_us(start_ts) + 3000000) // 6000000 / 10 as duration_min
from {{episode_readings}} r
where r.stockout_type is not null
group by station_id, episode_no
