with entries as (
    select feed, poll_id, network_id, fetched_at, unnest(stations) as entry from {{feed_documents}}
), members as (
    select *, unnest(json_keys(entry)) as key_name, lower(json_type(unnest(json_extract(entry, '$.*')))) as kind
    from entries
    where json_type(entry) = 'OBJECT'
)
select feed, key_name,
       case when kind = 'varchar' then 'string' when kind in ('bigint', 'ubigint', 'double') then 'number'
            else kind end as json_type,
       count(*) as n_entries, count(distinct poll_id) as n_docs, count(distinct network_id) as n_networks,
       min(fetched_at) as first_seen_at
from members
group by all
