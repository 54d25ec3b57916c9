-- The curated trips that have a time and an origin zone.
SELECT *, origin_zone AS zone_id, date_trunc('week', event_time)::DATE AS week_start,
       (isodow(event_time) - 1)::INT AS weekday, hour(event_time)::INT AS hour_of_day
FROM trips_curate
WHERE origin_zone > 0 AND event_time IS NOT NULL
