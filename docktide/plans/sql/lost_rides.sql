with steps as (
    select station_id, hour(snapshot_ts) as hour_of_day, is_empty, is_full, lead(bikes::bigint) over w - bikes as rise,
           (epoch_us(lead(snapshot_ts) over w) - epoch_us(snapshot_ts)) / 60e6 as minutes
    from {{in_scope_readings}}
    window w as (partition by station_id order by snapshot_ts)
    qualify minutes <= 15
), open as (
    select *, if(is_empty, null, greatest(-rise, 0)) as rentals, if(is_empty, null, minutes) as renting,
              if(is_full, null, greatest(rise, 0)) as arrivals, if(is_full, null, minutes) as accepting
    from steps
), rated as (
    select *,
        coalesce(sum(rentals) over h / sum(renting) over h, sum(rentals) over s / sum(renting) over s, 0) as rental_rate,
        coalesce(sum(arrivals) over h / sum(accepting) over h, sum(arrivals) over s / sum(accepting) over s, 0) as return_rate
    from open
    window s as (partition by station_id), h as (partition by station_id, hour_of_day)
)
select station_id, sum(if(is_empty, minutes, 0)) as empty_min, sum(if(is_full, minutes, 0)) as full_min,
       sum(if(is_empty, minutes * rental_rate, 0)) as lost_rentals, sum(if(is_full, minutes * return_rate, 0)) as lost_returns
from rated
group by station_id
