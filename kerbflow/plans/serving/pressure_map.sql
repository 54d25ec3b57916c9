-- Each zone's newest window of the last two minutes.
SELECT zone_id, zone_name, centre_lon, centre_lat, window_start, active_vehicles, pending_requests,
       ratio, CASE WHEN ratio >= 2 THEN 'high' WHEN ratio >= 1 THEN 'mild'
                   ELSE 'balanced' END AS pressure
FROM latest_demand_windows JOIN zones_load USING (zone_id)
WHERE recency = 1 AND window_start > (SELECT now FROM last_arrival) - INTERVAL 2 MINUTE
