-- Trip lengths in linear and in logarithmic bins.
WITH bins(bin_scale, bin_index, low_km, high_km, is_top) AS (
    SELECT 'linear', i::INT, 40 * i / 79, 40 * (i + 1) / 79, i = 78 FROM range(79) AS r(i)
    UNION ALL
    SELECT 'log', i::INT, 0.2 * pow(250, i / 24), 0.2 * pow(250, (i + 1) / 24), i = 23
    FROM range(24) AS r(i)
)
SELECT *, trips / (high_km - low_km)
          / greatest(sum(trips) OVER (PARTITION BY bin_scale), 1) AS density
FROM (SELECT bin_scale, bin_index, low_km, high_km, count(length_km) AS trips
      FROM bins LEFT JOIN plausible_lengths
        ON length_km >= low_km AND (length_km < high_km OR (is_top AND length_km = high_km))
      GROUP BY ALL)
