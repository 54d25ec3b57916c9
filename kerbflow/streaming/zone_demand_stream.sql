-- 30-second demand over the messages that came in time.
SELECT zone_id, window_start, count(DISTINCT taxi_id) AS active_vehicles,
       count(*) FILTER (is_request) AS pending_requests,
       pending_requests / greatest(active_vehicles, 1) AS ratio, 0::DOUBLE AS forecast_demand
FROM zone_events WHERE NOT is_missed
GROUP BY zone_id, window_start
