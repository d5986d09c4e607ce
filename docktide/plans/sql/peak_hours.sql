select stockout_type, hour_of_day, if(stockout_type = 'empty', empty_pct, full_pct) as peak_pct
from (select *, unnest(['empty', 'full']) as stockout_type from {{hourly_profile}})
qualify row_number() over (partition by stockout_type order by peak_pct desc, hour_of_day) = 1
