with members as (
    select station_id, min(snapshot_ts) over w as start_ts, snapshot_ts as alert_ts, stockout_type,
           row_number() over w as n_readings
    from {{episode_readings}}
    where stockout_type is not null
    window w as (partition by station_id, episode_no order by snapshot_ts)
)
select * from members
where alert_ts >= start_ts + interval 60 minute
qualify row_number() over (partition by station_id, start_ts order by alert_ts) = 1
