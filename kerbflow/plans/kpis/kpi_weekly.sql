-- The four weekly KPIs in one shape.
WITH weeks AS (
    SELECT week_start, zone_id, count(*)::DOUBLE AS trips, avg(gps_point_count * 15 / 60) AS mean,
           CASE WHEN zone_id <= 5 THEN 3.0 WHEN zone_id <= 10 THEN 1.5 ELSE 0.8 END AS supply
    FROM demand_trips GROUP BY week_start, zone_id
), kpis(kpi_name, week_start, zone_id, kpi_rank, hour_of_day, metric_value) AS (
    SELECT 'trips_per_zone', week_start, zone_id, 1, NULL::INT, trips FROM weeks
    UNION ALL
    SELECT 'avg_trip_duration', week_start, zone_id, 1, NULL, mean FROM weeks
    UNION ALL
    SELECT 'coverage_gap', week_start, zone_id, 1, NULL, trips - 100 * supply
    FROM weeks WHERE trips > 50 AND supply < 2
    UNION ALL
    SELECT 'peak_demand_hours', week_start, zone_id,
           row_number() OVER (PARTITION BY week_start, zone_id
                              ORDER BY trip_count DESC, hour_of_day)::INT AS place,
           hour_of_day, trip_count
    FROM kpi_hourly_rollup WHERE zone_id > 0 QUALIFY place <= 3
)
SELECT kpi_name, week_start, zone_id, kpi_rank, hour_of_day,
       coalesce(zone_name, 'Unknown') AS zone_name, metric_value
FROM kpis JOIN zones_load USING (zone_id)
