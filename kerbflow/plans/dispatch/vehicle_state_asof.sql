-- The taxis available in each request's zone at its moment.
SELECT trip_id, origin_zone, requested_at, count(taxi_id) AS available_taxis,
       first(taxi_id ORDER BY event_time, taxi_id) AS oldest_taxi_id, min(event_time) AS last_seen
FROM first_requests
LEFT JOIN position_spells
  ON zone_id = origin_zone AND lower(status) = 'available'
 AND event_time <= requested_at AND requested_at < coalesce(next_time, 'infinity')
GROUP BY trip_id, origin_zone, requested_at
