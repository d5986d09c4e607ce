select snapshot_ts, count(*) as rows_read,
       count(distinct b.station_id) filter (r.station_id is null) as rows_added,
       rows_added + (select count(*) from raw_status s where s.snapshot_ts = b.snapshot_ts) as rows_stored
from status_batch b left join raw_status r using (snapshot_ts, station_id)
where snapshot_ts is not null
group by b.snapshot_ts
