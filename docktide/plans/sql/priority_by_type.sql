select *, if(empty_pct > full_pct, 'empty', 'full') as dominant_type
from {{top_stockout_stations}}
