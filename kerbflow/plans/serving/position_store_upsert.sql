-- The last write of each key, if it is under an hour old.
SELECT zone_id, event_time, taxi_id, lat, lon, speed, status, received_at AS written_at
FROM accepted_positions
QUALIFY row_number() OVER (PARTITION BY zone_id, event_time, taxi_id
                           ORDER BY received_at DESC, msg_id DESC) = 1
    AND received_at > (SELECT max(received_at) FROM position_messages) - INTERVAL 1 HOUR
