with new_status as (from {{collected_status}}), new_info as (from {{collected_info}})
select * from (
    with raw_status as (from new_status), raw_info as (from new_info)
    select * from {{top_stockout_stations}}
)
