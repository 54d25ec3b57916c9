-- Every raw message with its zone and what the normaliser does with it.
SELECT *, CASE WHEN reject_reason IS NOT NULL THEN reject_reason
               WHEN lon NOT BETWEEN -7.8 AND -7.4
                    OR lat NOT BETWEEN 33.4 AND 33.7 THEN 'invalid_bbox'
               WHEN speed > 150 THEN 'speed_too_high'
               WHEN msg_id IN (SELECT msg_id FROM gps_late_split_stream WHERE is_late) THEN 'late'
               WHEN zone_id IS NULL THEN 'zone_not_found' ELSE 'kept' END AS outcome
FROM (SELECT *, (SELECT min(zone_id) FROM zones_load
                 WHERE lon BETWEEN lon_min AND lon_max
                   AND lat BETWEEN lat_min AND lat_max) AS zone_id
      FROM gps_parse)
