with loaded as (from {{status_append}}),
before as (from {{station_hour}}),
after as (with raw_status as (from loaded) select * from {{station_hour}})
select changed.*, if(before.station_id is null, 'insert', 'update') as change_type
from (from after except from before) changed
left join before on before.station_id = changed.station_id and before.hour_ts = changed.hour_ts
