-- The stored positions of the last 30 seconds.
SELECT zone_id, event_time, taxi_id, lat, lon, status
FROM position_store_upsert SEMI JOIN zones_load USING (zone_id)
WHERE event_time >= (SELECT max(received_at) FROM position_messages) - INTERVAL 30 SECOND
