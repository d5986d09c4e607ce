select station_id, last_reported, min(snapshot_ts) as first_seen_ts, max(snapshot_ts) as last_seen_ts,
       count(*) as n_readings, arg_min(r.bikes, snapshot_ts) as bikes, arg_min(r.docks, snapshot_ts) as docks,
       count(distinct (r.bikes, r.docks)) > 1 as counters_varied
from {{clean_readings}} r
where is_operating
group by all
