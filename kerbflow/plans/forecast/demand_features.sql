-- One row per zone and half hour of the year, with calendar, zone, weather and lag features.
WITH series AS (
    SELECT zone_id, slot_start, coalesce(trip_count, 0) AS trip_count
    FROM (SELECT zone_id, unnest(range(TIMESTAMP '2013-07-01', TIMESTAMP '2014-07-01',
                                       INTERVAL 30 MINUTE)) AS slot_start
          FROM zones_load)
    LEFT JOIN zone_slot_counts USING (zone_id, slot_start)
)
SELECT zone_id, slot_start, zone_id * 1000 + 5000 AS zone_population_density,
       (zone_id BETWEEN 6 AND 10)::INT AS zone_type_residential,
       (zone_id <= 5)::INT AS zone_type_commercial, (zone_id > 10)::INT AS zone_type_transit_hub,
       hour(slot_start)::INT AS hour_of_day, (dayofweek(slot_start) + 1)::INT AS day_of_week,
       isodow(slot_start) >= 6 AS is_weekend, isodow(slot_start) = 5 AS is_friday,
       w.is_raining IS TRUE AS is_raining, coalesce(w.temperature_bucket, 1) AS temperature_bucket,
       lag(trip_count, 48, 0) OVER in_zone AS demand_lag_1d,
       lag(trip_count, 336, 0) OVER in_zone AS demand_lag_7d,
       coalesce(avg(trip_count) OVER (in_zone ROWS BETWEEN 336 PRECEDING AND 1 PRECEDING), 0)
           AS rolling_7d_mean,
       trip_count
FROM series LEFT JOIN weather_dimension w ON observed_at = date_trunc('hour', slot_start)
WINDOW in_zone AS (PARTITION BY zone_id ORDER BY slot_start)
