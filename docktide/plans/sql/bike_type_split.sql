select poll_id, entry_no, station_id, num_bikes_mecha, num_bikes_ebike
from {{status_flatten}}
