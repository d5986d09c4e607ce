select feed, poll_id, 0 as entry_no, reason from {{feed_documents}} where reason is not null
union all
select feed, poll_id, entry_no, 'no_station_id' from {{feed_entries}} where station_id is null
