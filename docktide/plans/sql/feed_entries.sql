-- The elements of the station lists of the usable documents, with their id, if they have one.
with listed as (
    select feed, poll_id, fetched_at, snapshot_ts, unnest(stations) as entry,
           generate_subscripts(stations, 1)::int as entry_no
    from {{feed_documents}}
    where reason is null
)
select *, if(feed = 'info' or json_extract(entry, '$.station_id')::varchar not in ('null', '0', '0.0', '""'),
             json_extract(entry, '$.station_id'), json_extract(entry, '$.stationCode')) as id,
       if(regexp_full_match(id::varchar, '-?[0-9]+|".*"'), json_extract_string(id, '$'), null) as station_id
from listed
