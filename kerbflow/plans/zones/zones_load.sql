-- The usable zones, with their bounds in order and their centres.
SELECT z.zone_id, nullif(trim(z.zone_name, ' '), '') AS zone_name,
       least(z.lon_min, z.lon_max) AS lon_min, greatest(z.lon_min, z.lon_max) AS lon_max,
       least(z.lat_min, z.lat_max) AS lat_min, greatest(z.lat_min, z.lat_max) AS lat_max,
       (z.lon_min + z.lon_max) / 2 AS centre_lon, (z.lat_min + z.lat_max) / 2 AS centre_lat
FROM city_zones z
WHERE z.zone_id > 0 AND isfinite(z.lon_min + z.lon_max + z.lat_min + z.lat_max)
