-- Ride requests as typed columns, or the reason for rejecting them.
WITH asks AS (
    SELECT msg_id, shard, received_at, coalesce(f['tripId'].words, f['trip_id'].words) AS trip_id,
           coalesce(f['riderId'].words, f['rider_id'].words) AS rider_id,
           coalesce(f['originZone'].whole, f['origin_zone'].whole) AS origin_zone,
           coalesce(f['destinationZone'].whole, f['destination_zone'].whole) AS destination_zone,
           if(f['requestedAt'].words IS NULL, f['requested_at'], f['requestedAt']) AS stamp,
           stamp['instant'] AS requested_at,
           coalesce(f['callType'].words, f['call_type'].words) AS call_type,
           CASE WHEN flaw IS NOT NULL THEN flaw
                WHEN trip_id || rider_id || origin_zone || destination_zone || stamp['words']
                     || call_type IS NULL THEN 'missing_field'
                WHEN requested_at IS NULL THEN 'bad_time' END AS reject_reason
    FROM message_fields WHERE log = 'request'
)
SELECT m.msg_id, m.shard, m.received_at, m.reject_reason,
       p.trip_id, p.rider_id, p.origin_zone, p.destination_zone, p.requested_at, p.call_type
FROM asks m LEFT JOIN asks p ON p.msg_id = m.msg_id AND p.reject_reason IS NULL
