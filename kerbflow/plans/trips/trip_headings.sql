-- Each trip's straight distance and bearing, against the bearing of the business district.
SELECT trip_id, event_time,
       2 * 6371.0088 * asin(sqrt(
           pow(sin(radians(dest_lat - origin_lat) / 2), 2)
           + cos(radians(origin_lat)) * cos(radians(dest_lat))
             * pow(sin(radians(dest_lon - origin_lon) / 2), 2))) AS straight_km,
       (degrees(bearings[1]) + 360) % 360 AS bearing_deg,
       cos(bearings[1] - bearings[2]) > 0.5 AS is_cbd_bound
FROM (SELECT *, [atan2(sin(radians(p[1] - origin_lon)) * cos(radians(p[2])),
                       cos(radians(origin_lat)) * sin(radians(p[2]))
                       - sin(radians(origin_lat)) * cos(radians(p[2]))
                         * cos(radians(p[1] - origin_lon)))
                 FOR p IN [[dest_lon, dest_lat], [-7.620, 33.588]]] AS bearings
      FROM trips_curate)
