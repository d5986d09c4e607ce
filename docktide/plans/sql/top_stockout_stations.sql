select (row_number() over (order by stockout_pct desc, station_name nulls last))::int as priority, *
from {{station_summary}}
qualify priority <= 15
