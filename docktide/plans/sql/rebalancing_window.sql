with shifts as (
    select network_id, ((local_hour + 24 - hours_in) % 24)::int as start_hour, count(*) as n_readings,
           (20000 * count(*) filter (is_full) + n_readings) // (2 * n_readings) / 100 as full_pct
    from (select *, unnest(range(5)) as hours_in from {{local_readings}})
    group by network_id, start_hour
    having count(distinct local_hour) = 5
)
select * from shifts
qualify row_number() over (partition by network_id order by full_pct desc, start_hour) = 1
