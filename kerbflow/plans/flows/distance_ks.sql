-- The two-sample Kolmogorov-Smirnov test of recorded against taximeter distances.
WITH pooled(km, a, b) AS (
    SELECT length_km, 1, 0 FROM plausible_lengths
    UNION ALL SELECT distance_km, 0, 1 FROM ride_outcomes WHERE outcome = 'kept'
)
SELECT count(*) FILTER (a = 1) AS recorded_n, count(*) FILTER (b = 1) AS meter_n,
       max(gap) AS ks_statistic,
       1.358 * sqrt((recorded_n + meter_n) / nullif(recorded_n * meter_n, 0)) AS critical_value,
       ks_statistic <= critical_value AS passed
FROM (SELECT a, b, abs(sum(a) OVER (ORDER BY km) / nullif(sum(a) OVER (), 0)
                       - sum(b) OVER (ORDER BY km) / nullif(sum(b) OVER (), 0)) AS gap
      FROM pooled)
