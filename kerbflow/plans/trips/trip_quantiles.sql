-- Exact quantiles of distance, duration and fare.
SELECT measure, trips, q[1] AS p5, q[2] AS p50, q[3] AS p95, q[4] AS p99
FROM (SELECT unnest(['distance_km', 'duration_sec', 'fare']) AS measure, count(*) AS trips,
             unnest([quantile_cont(distance_km, [0.05, 0.5, 0.95, 0.99]),
                     quantile_cont(duration_sec::DOUBLE, [0.05, 0.5, 0.95, 0.99]),
                     quantile_cont(fare, [0.05, 0.5, 0.95, 0.99])]) AS q
      FROM trip_tariff)
