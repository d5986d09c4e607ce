select * from {{station_hour}}
