-- The stream's windows that start in the hour before the last message, graded by their ratio.
SELECT zone_id, window_start, active_vehicles, pending_requests, ratio, forecast_demand,
       CASE WHEN ratio < 1 THEN 'balanced' WHEN ratio < 2 THEN 'mild' ELSE 'high' END AS pressure
FROM zone_demand_stream,
     (SELECT max(received_at) AS latest
      FROM (FROM position_messages UNION ALL FROM request_messages))
WHERE window_start BETWEEN latest - INTERVAL 1 HOUR AND latest
