-- Each trip's first request, with the ten-second mark that follows it.
SELECT trip_id, origin_zone, requested_at,
       time_bucket(INTERVAL 10 SECOND, requested_at) + INTERVAL 10 SECOND AS round_at
FROM request_parse WHERE reject_reason IS NULL
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY trip_id)
