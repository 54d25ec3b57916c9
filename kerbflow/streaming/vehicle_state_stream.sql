-- Each taxi's last message to arrive, unless it says that the taxi is offline.
SELECT taxi_id, zone_id, lat, lon, status, event_time AS last_seen,
       lower(status) = 'available' AS is_available
FROM accepted_positions
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY received_at DESC, msg_id DESC) = 1
    AND lower(status) <> 'offline'
