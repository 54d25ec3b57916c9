-- 30-second demand over all messages.
SELECT zone_id, window_start, count(DISTINCT taxi_id) AS active_vehicles,
       count(*) FILTER (is_request) AS pending_requests,
       pending_requests / greatest(active_vehicles, 1) AS ratio,
       count(*) FILTER (is_missed) AS late_messages
FROM zone_events
GROUP BY zone_id, window_start
