-- The daily demand curve.
SELECT *, trips / sum(trips) OVER () AS share, trips / max(trips) OVER () AS multiplier
FROM (SELECT local_hour, sum(n)::BIGINT AS trips,
             (sum(n) FILTER (weekday >= 5))::BIGINT AS weekend_trips
      FROM local_week GROUP BY local_hour)
