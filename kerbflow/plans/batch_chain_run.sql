-- The rows and trips in each table of the batch chain.
SELECT 'trips_curate' AS output_name, count(*) AS row_count, count(*) AS trip_total
FROM trips_curate
UNION ALL
SELECT 'kpi_weekly', count(*),
       coalesce(sum(metric_value) FILTER (kpi_name = 'trips_per_zone'), 0)::BIGINT
FROM kpi_weekly
UNION ALL
SELECT 'kpi_hourly_rollup', count(*), coalesce(sum(trip_count) FILTER (zone_id = 0), 0)::BIGINT
FROM kpi_hourly_rollup
UNION ALL
SELECT 'demand_features', count(*), coalesce(sum(trip_count), 0)::BIGINT FROM demand_features
