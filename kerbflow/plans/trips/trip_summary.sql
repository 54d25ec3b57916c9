-- Priced trips by origin zone, and under -1 all of them.
SELECT coalesce(origin_zone, -1) AS zone_id, count(*) AS trips, avg(distance_km) AS mean_km,
       avg(duration_sec / 60) AS mean_minutes, avg(fare) AS mean_fare,
       avg(is_cbd_bound::INT) AS cbd_share
FROM trip_tariff JOIN trips_curate USING (trip_id) JOIN trip_headings USING (trip_id)
GROUP BY ROLLUP (origin_zone)
