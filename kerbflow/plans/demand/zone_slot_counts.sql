-- Trips and taxis per zone and half hour.
SELECT zone_id, time_bucket(INTERVAL 30 MINUTE, event_time) AS slot_start,
       count(*) AS trip_count, count(DISTINCT taxi_id) AS taxis
FROM demand_trips
GROUP BY ALL
