-- Trips by week, zone and hour, with city totals under zone 0.
SELECT week_start, coalesce(zone_id, 0) AS zone_id, hour_of_day, count(*) AS trip_count
FROM demand_trips
GROUP BY week_start, hour_of_day, ROLLUP (zone_id)
