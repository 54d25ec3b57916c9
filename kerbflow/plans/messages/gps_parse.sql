-- Raw pings as typed columns, or the reason for rejecting them.
WITH pings AS (
    SELECT msg_id, shard, received_at, f['taxi_id'].words AS taxi_id,
           f['timestamp'].instant AS event_time, f['lat'].number AS lat, f['lon'].number AS lon,
           f['speed'].number AS speed, f['status'].words AS status,
           coalesce(f['trip_id'].words, '') AS trip_id,
           CASE WHEN flaw IS NOT NULL THEN flaw
                WHEN taxi_id || f['timestamp'].words || status || lat || lon || speed IS NULL
                THEN 'missing_field'
                WHEN event_time IS NULL THEN 'bad_time' END AS reject_reason
    FROM message_fields WHERE log = 'gps'
)
SELECT m.msg_id, m.shard, m.received_at, m.reject_reason,
       p.taxi_id, p.event_time, p.lat, p.lon, p.speed, p.status, p.trip_id
FROM pings m LEFT JOIN pings p ON p.msg_id = m.msg_id AND p.reject_reason IS NULL
