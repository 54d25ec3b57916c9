-- Observed against planned trips in each hour of the week.
SELECT *, planned_level / sum(planned_level) OVER () * sum(trips) OVER () AS planned_trips
FROM (SELECT weekday, local_hour, n AS trips,
             CASE WHEN weekday = 6 THEN 0.6 WHEN weekday = 4 AND local_hour IN (12, 13, 14) THEN 0.7
                  ELSE 1 END::DOUBLE AS day_factor,
             day_factor * multiplier AS planned_level
      FROM local_week JOIN hour_profile USING (local_hour))
