-- Each trip origin's zone under every policy.
SELECT trip_id, count(z.zone_id)::INT AS zones_containing, min(z.zone_id) AS first_zone,
       first(z.zone_id ORDER BY (lon_max - lon_min) * (lat_max - lat_min)
                                * cos(radians(centre_lat)), z.zone_id) AS smallest_zone,
       coalesce(first_zone, min(nearest)) AS resolved_zone,
       if(first_zone IS NULL, 'nearest', 'bbox') AS method
FROM (SELECT *, (SELECT first(zone_id ORDER BY pow(centre_lon - origin_lon, 2)
                                               + pow(centre_lat - origin_lat, 2), zone_id)
                 FROM zones_load) AS nearest
      FROM trips_curate)
LEFT JOIN zones_load z
  ON origin_lon BETWEEN lon_min AND lon_max AND origin_lat BETWEEN lat_min AND lat_max
GROUP BY trip_id
