-- The evening against the night, and Friday noon against the hour before.
SELECT count(*) FILTER (h BETWEEN 17 AND 19) AS evening_trips,
       count(*) FILTER (h BETWEEN 1 AND 4) AS night_trips,
       evening_trips / greatest(night_trips, 1) AS peak_ratio, peak_ratio >= 4 AS peak_passed,
       count(*) FILTER (friday AND h = 12) AS friday_noon_trips,
       count(*) FILTER (friday AND h = 11) AS friday_morning_trips,
       friday_noon_trips / nullif(friday_morning_trips, 0) AS friday_ratio,
       friday_ratio < 0.6 AS friday_passed
FROM (SELECT hour(event_time) AS h, isodow(event_time) = 5 AS friday FROM kept_trips)
