with texts as (
    select *,
           ifnull(json_extract(entry, '$.numBikesAvailable'), json_extract(entry, '$.num_bikes_available')) as bikes,
           ifnull(json_extract(entry, '$.numDocksAvailable'), json_extract(entry, '$.num_docks_available')) as docks,
           json_type(entry, '$.num_bikes_available_types') = 'ARRAY' as has_types,
           json_extract(entry, '$.last_reported')::varchar as reported
    from {{feed_entries}}
    where feed = 'status' and station_id is not null
), numbers as (
    select *,
           [[if(regexp_full_match(v::varchar, '-?[0-9]+|"[0-9]+"'), try_cast(trim(v::varchar, '"') as int), null)
             for v in vs]
            for vs in [json_extract(entry, '$.num_bikes_available_types[*].mechanical'),
                       json_extract(entry, '$.num_bikes_available_types[*].ebike'),
                       [bikes, docks],
                       json_extract(entry, ['$.is_installed', '$.is_renting', '$.is_returning'])]] as n,
           if(regexp_full_match(reported, '-?[0-9][0-9.eE+-]*|"[0-9]+"'),
              trunc(try_cast(trim(reported, '"') as double)), null) as seconds
    from texts
)
select poll_id, entry_no, snapshot_ts, station_id,
       if(has_types, try_cast(ifnull(list_sum(n[1]), 0) as int), null) as num_bikes_mecha,
       if(has_types, try_cast(ifnull(list_sum(n[2]), 0) as int), null) as num_bikes_ebike,
       n[3][1] as num_bikes_total, n[3][2] as num_docks_available,
       try_cast(n[4][1] as smallint) as is_installed,
       try_cast(n[4][2] as smallint) as is_renting,
       try_cast(n[4][3] as smallint) as is_returning,
       case when seconds between -62135596800 and 253402300799
            then make_timestamptz(seconds::bigint * 1000000) end as last_reported
from numbers
