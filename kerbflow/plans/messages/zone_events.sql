-- Accepted positions and requests with their window, and whether their shard had closed it.
SELECT *, (window_start + INTERVAL 210 SECOND
           <= max(event_time) OVER (PARTITION BY is_request, shard ORDER BY msg_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          ) IS TRUE AS is_missed
FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start
      FROM (SELECT false AS is_request, shard, msg_id, zone_id, event_time, taxi_id
            FROM accepted_positions
            UNION ALL
            SELECT true, shard, msg_id, origin_zone, requested_at, NULL
            FROM request_parse WHERE reject_reason IS NULL))
