-- Each trip's length along its recorded points.
WITH lengths AS (
    SELECT a.trip_id,
           sum(2 * 6371.0088 * asin(sqrt(
                pow(sin(radians(b.raw_lat - a.raw_lat) / 2), 2)
                + cos(radians(a.raw_lat)) * cos(radians(b.raw_lat))
                  * pow(sin(radians(b.raw_lon - a.raw_lon) / 2), 2)))) AS km
    FROM kept_points a
    JOIN kept_points b ON b.trip_id = a.trip_id AND b.point_index = a.point_index + 1
    GROUP BY a.trip_id
)
SELECT trip_id, len(points)::INT AS gps_point_count, nullif(km, 0) AS length_km,
       abs(points[1][1] - points[-1][1]) < 0.001
       AND abs(points[1][2] - points[-1][2]) < 0.001 AS is_round_trip
FROM kept_trips LEFT JOIN lengths USING (trip_id)
