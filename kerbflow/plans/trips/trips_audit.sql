-- Clamped and unzoned trip ends, and the gate's verdict.
WITH ends AS (
    SELECT unnest(['origin', 'dest']) AS trip_end, unnest([origin_zone, dest_zone]) AS zone_id,
           unnest([points[1], points[-1]]) AS spot
    FROM trips_curate JOIN kept_trips USING (trip_id)
)
SELECT trip_end, count(zone_id) AS trips, count(*) FILTER (zone_id = 0) AS out_of_bounds,
       out_of_bounds / greatest(trips, 1) AS out_of_bounds_rate,
       count(*) FILTER (spot[1] NOT BETWEEN -8.7 AND -8.5
                        OR spot[2] NOT BETWEEN 41.1 AND 41.2) AS clamped,
       clamped / greatest(trips, 1) AS clamped_rate,
       CASE WHEN out_of_bounds_rate > 0.3 THEN 'fail' WHEN clamped_rate > 0.1 THEN 'warn'
            ELSE 'pass' END AS verdict
FROM (VALUES ('origin'), ('dest')) AS both_ends(trip_end) LEFT JOIN ends USING (trip_end)
GROUP BY trip_end
