-- Each submission's errors in travel time and destination.
SELECT submission, count(*) AS estimates, count(*) - count(lon) AS unknown_trips,
       count(error_sec) AS timed, sqrt(avg(error_sec * error_sec)) AS rmse_sec,
       count(error_km) AS placed, avg(error_km) AS mean_error_km
FROM (SELECT submission, points[-1][1] AS lon, points[-1][2] AS lat,
             if(isfinite(travel_sec), travel_sec - 15 * (len(points) - 1), NULL) AS error_sec,
             CASE WHEN isfinite(dest_lon) AND isfinite(dest_lat) THEN 2 * 6371 * asin(sqrt(
                pow(sin(radians(lat - dest_lat) / 2), 2)
                + cos(radians(dest_lat)) * cos(radians(lat))
                  * pow(sin(radians(lon - dest_lon) / 2), 2))) END AS error_km
      FROM trip_estimates LEFT JOIN kept_trips USING (trip_id))
GROUP BY submission
