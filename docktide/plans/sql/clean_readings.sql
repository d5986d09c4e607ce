select snapshot_ts, station_id,
       ifnull(num_bikes_total, 0) as bikes,
       ifnull(num_bikes_mecha, 0) as mechanical_bikes,
       ifnull(num_bikes_ebike, 0) as ebikes,
       ifnull(num_docks_available, 0) as docks,
       is_installed = 1 as installed, is_renting = 1 as renting, is_returning = 1 as accepts_returns,
       last_reported,
       bikes::bigint + docks as active_slots,
       active_slots > 0 as in_service,
       in_service and installed and renting and accepts_returns as is_operating,
       bikes = 0 as is_empty, docks = 0 as is_full, is_empty or is_full as is_stockout
from raw_status
