-- Every point of the kept trips: as recorded, as fractions of the recorded frame, and in the city.
SELECT trip_id, taxi_id, event_time, (i - 1)::INT AS point_index, i = n AS is_last,
       spot[1] AS raw_lon, spot[2] AS raw_lat,
       (raw_lon + 8.7) / (-8.5::DOUBLE + 8.7) AS east,
       (raw_lat - 41.1) / (41.2::DOUBLE - 41.1) AS north,
       least(greatest(-7.73 + east * (-7.48::DOUBLE + 7.73), -7.73), -7.48) AS lon,
       least(greatest(33.51 + north * (33.645::DOUBLE - 33.51), 33.51), 33.645) AS lat
FROM (SELECT trip_id, taxi_id, event_time, len(points) AS n, unnest(points) AS spot,
             generate_subscripts(points, 1) AS i
      FROM kept_trips)
