-- Records by month and outcome.
SELECT *, row_count / sum(row_count) OVER (PARTITION BY pickup_month) AS share
FROM (SELECT coalesce(strftime(pickup_at, '%Y-%m'), 'unknown') AS pickup_month, outcome,
             count(*) AS row_count
      FROM ride_outcomes GROUP BY ALL)
