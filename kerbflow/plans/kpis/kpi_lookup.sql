-- The newest 50 rows of each KPI.
SELECT kpi_name,
       row_number() OVER (PARTITION BY kpi_name
                          ORDER BY week_start DESC, zone_id, kpi_rank)::INT AS list_position,
       week_start, zone_id, kpi_rank, zone_name, metric_value
FROM kpi_weekly
QUALIFY list_position <= 50
