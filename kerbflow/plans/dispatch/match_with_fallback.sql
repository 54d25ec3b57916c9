-- Step by step, unserved requests queue in their next nearest zone behind those served there.
WITH RECURSIVE steps AS (
    SELECT *, -1 AS step, NULL::BIGINT AS zone_id, NULL::BIGINT AS place, NULL::INT AS fallback_rank
    FROM first_requests
    UNION ALL
    SELECT trip_id, origin_zone, requested_at, a.round_at, step + 1, q.zone_id, q.place,
           coalesce(fallback_rank, if(q.place IS NULL, NULL, step + 1))
    FROM (SELECT *, row_number() OVER (PARTITION BY round_at, asked
                                       ORDER BY place NULLS LAST, requested_at, trip_id) AS turn
          FROM (SELECT s.*, coalesce(s.zone_id, if(step < 0, origin_zone, other_zone)) AS asked
                FROM steps s
                LEFT JOIN zone_proximity p ON p.zone_id = origin_zone AND proximity_rank = step + 1
                WHERE step < (SELECT count(*) FROM zones_load))) a
    LEFT JOIN taxi_queues q ON q.round_at = a.round_at AND q.zone_id = asked AND q.place = turn
)
SELECT trip_id, origin_zone, requested_at, s.round_at, taxi_id, s.zone_id AS matched_zone,
       fallback_rank,
       if(taxi_id IS NULL, NULL, greatest(10, floor(2 * 6371 * asin(sqrt(
                pow(sin(radians(centre_lat - lat) / 2), 2)
                + cos(radians(lat)) * cos(radians(centre_lat))
                  * pow(sin(radians(centre_lon - lon) / 2), 2))) / 25 * 3600)))::INT AS eta_seconds
FROM steps s
LEFT JOIN taxi_queues q ON q.round_at = s.round_at AND q.zone_id = s.zone_id AND q.place = s.place
LEFT JOIN zones_load z ON z.zone_id = origin_zone
WHERE step = (SELECT count(*) FROM zones_load)
