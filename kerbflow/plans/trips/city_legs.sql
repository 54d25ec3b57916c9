-- Every point in the city with the one before it; a first point is its own predecessor.
SELECT b.*, a.lon AS from_lon, a.lat AS from_lat,
       2 * 6371 * asin(sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat))
             * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS km
FROM kept_points b
JOIN kept_points a ON a.trip_id = b.trip_id AND a.point_index = greatest(b.point_index - 1, 0)
