-- Every raw point in the service area, once per zone that contains it.
SELECT trip_id, taxi_id, start_epoch, call_type, (i - 1)::INT AS point_index, lon, lat,
       coalesce(zone_id, -1) AS zone_id, zone_name
FROM (SELECT *, -7.8 + (spot[1] + 8.7) / (-8.5::DOUBLE + 8.7) * (-7.4::DOUBLE + 7.8) AS lon,
             33.4 + (spot[2] - 41.1) / (41.2::DOUBLE - 41.1) * (33.7::DOUBLE - 33.4) AS lat
      FROM (SELECT trip_id, taxi_id, start_epoch, call_type, unnest(points) AS spot,
                   generate_subscripts(points, 1) AS i
            FROM parsed_trips))
LEFT JOIN zones_load ON lon BETWEEN lon_min AND lon_max AND lat BETWEEN lat_min AND lat_max
