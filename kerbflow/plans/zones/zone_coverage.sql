-- The trips, taxis and weeks that reach each zone.
SELECT z.zone_id, count(t.trip_id) AS origin_trips,
       (SELECT count(*) FROM trips_curate d WHERE d.dest_zone = z.zone_id) AS dest_trips,
       count(DISTINCT taxi_id) AS taxis,
       count(DISTINCT date_trunc('week', event_time)) AS active_weeks,
       count(t.trip_id) > 0 AND z.zone_id IN (SELECT dest_zone FROM trips_curate) AS covered
FROM zones_load z LEFT JOIN trips_curate t ON t.origin_zone = z.zone_id
GROUP BY z.zone_id
