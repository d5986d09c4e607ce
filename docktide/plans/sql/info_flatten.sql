with fields as (
    select *,
           if(json_extract(entry, '$.stationCode')::varchar not in ('null', '0', '0.0', '""'),
              json_extract(entry, '$.stationCode'), json_extract(entry, '$.station_code')) as code,
           json_extract(entry, '$.capacity')::varchar as docks
    from {{feed_entries}}
    where feed = 'info' and station_id is not null
), typed as (
    select *,
           [if(regexp_full_match(v::varchar, '-?[0-9]+|".*"'), json_extract_string(v, '$'), null)
            for v in [code, json_extract(entry, '$.name')]] as words,
           [if(regexp_full_match(v::varchar, '-?[0-9][0-9.eE+-]*|"[+-]?[0-9.]+"'),
               try_cast(trim(v::varchar, '"') as double), null)
            for v in json_extract(entry, ['$.lat', '$.lon'])] as degrees
    from fields
)
select poll_id, entry_no, station_id, words[1] as station_code, words[2] as name, degrees[1] as lat, degrees[2] as lon,
       if(regexp_full_match(docks, '-?[0-9]+|"[0-9]+"'), try_cast(trim(docks, '"') as int), null) as capacity
from typed
