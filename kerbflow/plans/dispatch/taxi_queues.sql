-- At every ten-second mark with requests, each zone's available taxis, longest unseen first.
SELECT round_at, zone_id, taxi_id, event_time, lon, lat,
       row_number() OVER (PARTITION BY round_at, zone_id ORDER BY event_time, taxi_id) AS place
FROM (SELECT DISTINCT round_at FROM first_requests)
JOIN position_spells ON event_time < round_at AND round_at <= coalesce(next_time, 'infinity')
WHERE lower(status) = 'available'
