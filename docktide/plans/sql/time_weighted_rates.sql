select station_id, count(*) as n_readings, sum(length) / 60000000 as observed_min,
       sum(if(stockout_type is null, 0, length)) / 60000000 as stockout_min,
       100 * count(stockout_type) / n_readings as per_reading_pct, 100 * stockout_min / observed_min as per_minute_pct
from (select *, epoch_us(row_end_ts) - epoch_us(snapshot_ts) as length from {{episode_readings}})
group by station_id
