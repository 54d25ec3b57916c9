-- The finite values of each numeric column.
SELECT column_name, count(v) AS present, count(seen) - count(v) AS missing, avg(v) AS mean_value,
       stddev_samp(v) AS stddev_value, min(v) AS min_value, max(v) AS max_value
FROM (VALUES ('passenger_count'), ('trip_distance'), ('fare_amount'), ('tip_amount'))
     AS wanted(column_name)
LEFT JOIN (SELECT column_name, true AS seen, if(isfinite(cell), cell, NULL) AS v
           FROM meter_trips UNPIVOT INCLUDE NULLS (
               cell FOR column_name IN (passenger_count, trip_distance, fare_amount, tip_amount))
          ) USING (column_name)
GROUP BY column_name
