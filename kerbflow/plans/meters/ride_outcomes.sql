-- Every taximeter record with the first quality rule that it fails.
SELECT *, trip_distance * 1.60934 AS distance_km,
       date_diff('second', pickup_at, dropoff_at) AS duration_sec,
       CASE WHEN duration_sec + pu_location_id + do_location_id IS NULL
                 OR isfinite(trip_distance + fare_amount) IS NOT TRUE THEN 'incomplete'
            WHEN trip_distance <= 0.1 THEN 'distance'
            WHEN fare_amount <= 2.5 THEN 'fare'
            WHEN duration_sec NOT BETWEEN 60 AND 10800 THEN 'duration'
            WHEN distance_km / (duration_sec / 3600) > 100 THEN 'speed'
            ELSE 'kept' END AS outcome
FROM meter_trips
