-- Each zone's newest 100 windows of the last day.
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY window_start DESC)::INT AS recency,
       window_start, active_vehicles, pending_requests, ratio
FROM zone_demand_backfill
WHERE window_start > (SELECT now FROM last_arrival) - INTERVAL 1 DAY
QUALIFY recency <= 100
