with around as (
    select *, lag(snapshot_ts) over w as prev_ts, lead(snapshot_ts) over w as next_ts,
           lag(is_stockout) over w as prev_stockout,
           is_stockout and (prev_stockout and prev_ts + interval 15 minute >= snapshot_ts) is not true as opens
    from {{in_scope_readings}}
    window w as (partition by station_id order by snapshot_ts)
)
select station_id, snapshot_ts, prev_ts, next_ts, prev_stockout,
       if(is_empty, 'empty', if(is_full, 'full', null)) as stockout_type,
       opens::int as is_start,
       if(next_ts <= snapshot_ts + interval 15 minute, next_ts, snapshot_ts + interval 5 minute) as row_end_ts,
       (sum(is_start) over (partition by station_id order by snapshot_ts))::bigint as episode_no
from around
