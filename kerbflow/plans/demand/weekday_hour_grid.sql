-- Trips in every zone, weekday and hour, and under zone 0 in the city.
SELECT coalesce(zone_id, 0) AS zone_id, weekday, hour_of_day, count(trip_id) AS trips
FROM (SELECT zone_id, (i // 24)::INT AS weekday, (i % 24)::INT AS hour_of_day
      FROM (SELECT zone_id, unnest(range(168)) AS i FROM zones_load))
LEFT JOIN demand_trips USING (zone_id, weekday, hour_of_day)
GROUP BY weekday, hour_of_day, ROLLUP (zone_id)
