select column_name, flag::int as bad_value, count(*) as n_rows, count(distinct station_id) as n_stations
from raw_status unpivot (flag for column_name in (is_installed, is_renting, is_returning))
where flag not in (0, 1)
group by all
