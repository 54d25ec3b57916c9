-- The demand windows that ended three minutes or more before the slower log's latest event.
SELECT zone_id, window_start, active_vehicles, pending_requests, ratio
FROM zone_demand_backfill
WHERE window_start + INTERVAL 210 SECOND <= (SELECT max(event_time) FROM accepted_positions)
  AND window_start + INTERVAL 210 SECOND <= (SELECT max(requested_at) FROM request_parse)
