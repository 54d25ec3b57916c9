-- The errors of repeating last week's demand in the held-out months.
SELECT coalesce(zone_id, 0) AS zone_id, count(*) AS slots, sum(trip_count)::BIGINT AS trips,
       sqrt(avg(pow(demand_lag_7d - trip_count, 2))) AS rmse,
       avg(abs(demand_lag_7d - trip_count)) AS mae
FROM demand_features WHERE slot_start >= DATE '2014-05-01'
GROUP BY ROLLUP (zone_id)
