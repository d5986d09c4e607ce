-- The pairs of different stations at most 2 km apart. A fiftieth of a degree of latitude is more than that.
with placed as (select *, floor(lat * 50)::int as band from {{station_positions}})
select a.station_id, b.station_id as other_id,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) as distance_m
from (select *, unnest([band - 1, band, band + 1]) as near_band from placed) a
join placed b on b.band = a.near_band
where a.station_id <> b.station_id and distance_m <= 2000
