-- The demand windows with their zone's daily rate as the forecast.
SELECT zone_id, window_start, active_vehicles, pending_requests, ratio,
       coalesce(daily_rate, 0) AS forecast_demand
FROM zone_demand_backfill LEFT JOIN zone_daily_rate USING (zone_id)
