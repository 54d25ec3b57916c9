-- Every accepted ping with the watermark of its shard on arrival.
SELECT *, (event_time < watermark) IS TRUE AS is_late
FROM (SELECT msg_id, shard, taxi_id, event_time,
             max(event_time) OVER (PARTITION BY shard ORDER BY msg_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 3 MINUTE AS watermark
      FROM gps_parse WHERE reject_reason IS NULL)
