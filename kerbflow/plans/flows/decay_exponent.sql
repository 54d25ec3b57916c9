-- The log-log slope of the length histogram.
SELECT samples, bins_used, if(bins_used >= 3, fitted, NULL) AS slope,
       if(samples < 2000 OR bins_used < 3, 1.8, least(greatest(-fitted, 1.2), 2.5)) AS beta,
       samples < 2000 OR bins_used < 3 AS is_fallback
FROM (SELECT (SELECT count(*) FROM plausible_lengths) AS samples, count(*)::INT AS bins_used,
             regr_slope(ln(trips / (high_km - low_km)), ln(low_km * high_km) / 2) AS fitted
      FROM distance_histogram WHERE bin_scale = 'log' AND trips > 0)
