-- Each timed trip's estimated distance, duration and fare.
SELECT trip_id, trip_hour, distance_km,
       greatest(floor(distance_km / speed * 3600), 60)::BIGINT AS duration_sec,
       round_even(2 * greatest(if(trip_hour BETWEEN 6 AND 19, 1, 1.5)
                               * (7 + 3.5 * distance_km + 0.6 * duration_sec / 60),
                               10), 0) / 2 AS fare
FROM (SELECT trip_id, hour(event_time)::INT AS trip_hour, 1.42 * straight_km AS distance_km,
             [42, 45, 47, 47, 45, 40, 32, 18, 16, 25, 30, 28,
              22, 20, 28, 30, 28, 15, 14, 14, 30, 35, 38, 42][trip_hour + 1]
             * CASE WHEN trip_hour BETWEEN 7 AND 9 THEN if(is_cbd_bound, 0.75, 1.05)
                    WHEN trip_hour BETWEEN 17 AND 20 THEN if(is_cbd_bound, 1.05, 0.80)
                    ELSE 1 END AS speed
      FROM trip_headings WHERE event_time IS NOT NULL)
