-- Each zone's trips per day with trips.
SELECT zone_id, count(*) AS trips, count(DISTINCT event_time::DATE) AS active_days,
       trips / active_days AS daily_rate, trips / 7 AS legacy_rate
FROM demand_trips
GROUP BY zone_id
