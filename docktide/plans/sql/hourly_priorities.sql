with rates as (
    select hour_of_day, stockout_type, station_id, station_name, count(*) as n_hours,
           (sum(if(stockout_type = 'empty', e, f)) + 5 * n_hours) // (10 * n_hours) / 10 as rate_pct
    from (select *, unnest(['empty', 'full']) as stockout_type from {{reported_hours}})
    group by hour_of_day, stockout_type, station_id, station_name
)
select hour_of_day, stockout_type,
       (row_number() over (partition by hour_of_day, stockout_type
                           order by rate_pct desc, n_hours desc, station_id))::int as priority,
       station_id, station_name, n_hours, rate_pct
from rates
where rate_pct > 0
qualify priority <= 15
