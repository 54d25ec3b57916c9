-- Hourly weather with its rain flag and temperature bucket.
SELECT observed_at, temperature_2m, precipitation,
       (precipitation > 0 AND NOT isnan(precipitation)) IS TRUE AS is_raining,
       CASE WHEN isnan(temperature_2m) THEN 1 WHEN temperature_2m < 15 THEN 0
            WHEN temperature_2m > 28 THEN 2 ELSE 1 END AS temperature_bucket
FROM weather_hours
