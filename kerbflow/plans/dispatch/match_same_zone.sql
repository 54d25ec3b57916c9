-- The n-th request of a zone gets its n-th taxi.
SELECT trip_id, origin_zone, requested_at, round_at, taxi_id, event_time AS last_seen
FROM (SELECT *, origin_zone AS zone_id,
             row_number() OVER (PARTITION BY round_at, origin_zone
                                ORDER BY requested_at, trip_id) AS place
      FROM first_requests)
LEFT JOIN taxi_queues USING (round_at, zone_id, place)
