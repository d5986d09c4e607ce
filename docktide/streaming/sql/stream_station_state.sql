select station_id, snapshot_ts, last_reported,
       ifnull(num_bikes_total, 0) as bikes, ifnull(num_docks_available, 0) as docks,
       if(is_installed = 1 and is_renting = 1 and is_returning = 1 and bikes::bigint + docks > 0,
          case when bikes = 0 then 'empty' when docks = 0 then 'full' else 'normal' end,
          'out_of_service') as station_state
from status_batch
where snapshot_ts is not null and station_id is not null
qualify row_number() over (partition by station_id order by snapshot_ts desc, received_at, row_id) = 1
