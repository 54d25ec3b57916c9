-- Each path resampled at equal distances.
WITH legs AS (
    SELECT *, sum(km) OVER (PARTITION BY trip_id ORDER BY point_index) - km AS from_km,
           sum(km) OVER (PARTITION BY trip_id) AS path_km
    FROM city_legs WHERE point_index > 0 AND event_time IS NOT NULL
), wanted AS (
    SELECT trip_id, unnest(range(pings))::INT AS ping_index, pings, path_km
    FROM (SELECT *, least(greatest(round_even(path_km / 25 * 240, 0) + 1, 2), 400)::INT AS pings
          FROM legs WHERE is_last)
), placed AS (
    SELECT w.trip_id, ping_index, taxi_id, event_time + to_seconds(15 * ping_index) AS ping_time,
           from_lon + coalesce((at_km - from_km) / nullif(km, 0), 0) * (l.lon - from_lon) AS lon,
           from_lat + coalesce((at_km - from_km) / nullif(km, 0), 0) * (l.lat - from_lat) AS lat
    FROM (SELECT *, ping_index * path_km / (pings - 1) AS at_km FROM wanted) w
    ASOF JOIN (SELECT * FROM legs WHERE km > 0 OR (path_km = 0 AND is_last)) l
      ON w.trip_id = l.trip_id AND w.at_km >= l.from_km
)
SELECT b.*,
       240 * 2 * 6371 * asin(sqrt(
                pow(sin(radians(b.lat - a.lat) / 2), 2)
                + cos(radians(a.lat)) * cos(radians(b.lat))
                  * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS speed_kmh
FROM placed b
JOIN placed a ON a.trip_id = b.trip_id AND a.ping_index = greatest(b.ping_index - 1, 0)
