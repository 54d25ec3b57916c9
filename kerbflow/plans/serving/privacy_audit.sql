-- The positions that lie at no zone centre.
SELECT msg_id, taxi_id, zone_id, event_time, lon, lat
FROM accepted_positions
WHERE NOT EXISTS (SELECT 1 FROM zones_load
                  WHERE abs(lon - centre_lon) < 0.005 AND abs(lat - centre_lat) < 0.005)
