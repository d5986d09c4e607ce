with writes as (
    select *, (num_bikes_mecha, num_bikes_ebike, num_bikes_total, num_docks_available,
               is_installed, is_renting, is_returning, last_reported)::varchar as version
    from (select distinct * from status_batch union all by name select * from raw_status)
    where snapshot_ts is not null and station_id is not null
), judged as (
    select *, first_value(version) over w as kept, first_value(num_bikes_total) over w as kept_bikes,
           first_value(num_docks_available) over w as kept_docks
    from writes
    window w as (partition by snapshot_ts, station_id order by received_at nulls first, row_id)
)
select snapshot_ts, station_id, count(*) > count(row_id) as was_stored, count(row_id) as n_deliveries,
       count(distinct version) as n_versions, count(*) filter (version <> kept) as n_overruled, kept_bikes, kept_docks
from judged
group by all
having n_versions > 1
