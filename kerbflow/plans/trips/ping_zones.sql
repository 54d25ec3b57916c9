-- Every recorded point with its time, zone and speed.
SELECT trip_id, point_index, event_time + to_seconds(15 * point_index) AS ping_time, lon, lat,
       coalesce(min(zone_id), 0) AS zone_id, 240 * km AS speed_kmh
FROM city_legs
LEFT JOIN zones_load ON lon BETWEEN lon_min AND lon_max AND lat BETWEEN lat_min AND lat_max
GROUP BY ALL
