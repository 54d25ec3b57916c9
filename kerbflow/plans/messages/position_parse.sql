-- Positions as typed columns, or the reason for rejecting them.
WITH reports AS (
    SELECT msg_id, shard, received_at, coalesce(f['taxiId'].words, f['taxi_id'].words) AS taxi_id,
           coalesce(f['zoneId'].whole, f['zone_id'].whole, f['arrondissement_id'].whole) AS zone_id,
           coalesce(f['eventTimeMillis'].millis, f['event_time_millis'].millis,
                    f['timestamp'].instant) AS event_time,
           f['lat'].number AS lat, f['lon'].number AS lon,
           coalesce(f['speedKmh'].number, f['speed_kmh'].number, f['speed'].number) AS speed,
           f['status'].words AS status,
           CASE WHEN flaw IS NOT NULL THEN flaw
                WHEN taxi_id || zone_id || event_time || lat || lon || speed || status IS NULL
                THEN 'missing_field' END AS reject_reason
    FROM message_fields WHERE log = 'position'
)
SELECT m.msg_id, m.shard, m.received_at, m.reject_reason,
       p.taxi_id, p.zone_id, p.event_time, p.lat, p.lon, p.speed, p.status
FROM reports m LEFT JOIN reports p ON p.msg_id = m.msg_id AND p.reject_reason IS NULL
