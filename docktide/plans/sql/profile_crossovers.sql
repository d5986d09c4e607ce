with led as (
    select hour_of_day, if(empty_pct > full_pct, 'empty', 'full') as dominant_type, empty_pct, full_pct
    from {{hourly_profile}}
)
select * from led
qualify dominant_type <> ifnull(lag(dominant_type) over (order by hour_of_day),
                                arg_max(dominant_type, hour_of_day) over ())
