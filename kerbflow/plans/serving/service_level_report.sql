-- Freshness and update intervals against their targets.
WITH measured(measure, sec) AS (
    SELECT 'position_age', epoch((SELECT max(received_at) FROM position_messages) - event_time)
    FROM position_store_upsert
    UNION ALL
    SELECT 'position_delay', epoch(received_at - event_time) FROM accepted_positions
    UNION ALL
    SELECT 'demand_interval',
           epoch(window_start - lag(window_start) OVER (PARTITION BY zone_id ORDER BY window_start))
    FROM zone_demand_stream
)
SELECT l.measure, count(sec) AS samples, avg(sec) AS mean_sec, min(sec) AS min_sec,
       list(sec ORDER BY sec)[count(sec) * 95 // 100 + 1] AS p95_sec, max(sec) AS max_sec,
       CASE WHEN samples = 0 THEN 'WARN'
            WHEN if(l.measure = 'demand_interval', mean_sec BETWEEN 25 AND 35, p95_sec < 15)
            THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM (VALUES ('position_age', 3600), ('position_delay', 3600), ('demand_interval', 300))
     AS l(measure, bound)
LEFT JOIN measured m ON m.measure = l.measure AND sec > 0 AND sec < bound
GROUP BY l.measure
