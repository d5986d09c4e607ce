-- The documents of both feeds with their station list, their own time and the reason to reject them, if any.
with parsed as (
    select *, case when json_valid(body) then if(json_type(body) = 'OBJECT', body::json, null) end as doc
    from (select 'status' as feed, * from status_docs union all select 'info', * from info_docs)
), stamped as (
    select *,
           if(json_type(doc, '$.data.stations') = 'ARRAY', json_extract(doc, '$.data.stations[*]'), null) as stations,
           if(json_extract(doc, '$.lastUpdatedOther')::varchar not in ('null', '0', '0.0', '""'),
              json_extract(doc, '$.lastUpdatedOther'), json_extract(doc, '$.last_updated'))::varchar as stamp,
           if(regexp_full_match(stamp, '-?[0-9][0-9.eE+-]*|"[0-9]+"'),
              trunc(try_cast(trim(stamp, '"') as double)), null) as seconds
    from parsed
)
select feed, poll_id, network_id, fetched_at, doc, stations,
       case when seconds between -62135596800 and 253402300799
            then make_timestamptz(seconds::bigint * 1000000) end as snapshot_ts,
       case when doc is null then 'bad_json'
            when stations is null then 'no_station_list'
            when feed = 'status' and snapshot_ts is null then 'no_time' end as reason
from stamped
