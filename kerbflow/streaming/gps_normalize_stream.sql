-- The kept pings at their zone's centre, one per zone, time and taxi.
SELECT zone_id, event_time, taxi_id, centre_lat AS lat, centre_lon AS lon, speed, status
FROM screened_pings JOIN zones_load USING (zone_id)
WHERE outcome = 'kept'
QUALIFY msg_id = max(msg_id) OVER (PARTITION BY zone_id, event_time, taxi_id)
