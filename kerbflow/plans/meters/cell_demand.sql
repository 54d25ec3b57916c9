-- Urban rides per pickup cell, weekday and hour.
SELECT x || '_' || y AS pickup_cell, day_of_week, hour_of_day,
       (SELECT coalesce(min(zone_id), 0) FROM zones_load
        WHERE (-7.68 + (x + 0.5) * 0.005)::DOUBLE BETWEEN lon_min AND lon_max
          AND (33.52 + (y + 0.5) * 0.004)::DOUBLE BETWEEN lat_min AND lat_max) AS zone_id,
       trip_count, avg_distance_km, avg_fare
FROM (SELECT (pu_location_id % 20)::INT AS x, (pu_location_id // 20 % 20)::INT AS y,
             (dayofweek(pickup_at) + 1)::INT AS day_of_week, hour(pickup_at)::INT AS hour_of_day,
             count(*) AS trip_count, avg(distance_km) AS avg_distance_km,
             avg(fare_amount) AS avg_fare
      FROM ride_outcomes WHERE outcome = 'kept' AND distance_km BETWEEN 0.5 AND 20
      GROUP BY ALL)
