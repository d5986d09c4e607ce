-- Within a spell, a reading's rank in its station and its rank among equal counters differ by a constant.
with ranked as (
    select *, row_number() over (partition by station_id order by snapshot_ts)
              - row_number() over (partition by station_id, bikes, docks order by snapshot_ts) as spell
    from {{clean_readings}}
    where is_operating
)
select station_id, min(snapshot_ts) as first_ts, max(snapshot_ts) as last_ts, bikes, docks, count(*) as n_readings,
       count(distinct last_reported) as n_states, if(n_states > 1, 'stuck', 'silent') as diagnosis
from ranked
group by station_id, bikes, docks, spell
having last_ts >= first_ts + interval 12 hour
