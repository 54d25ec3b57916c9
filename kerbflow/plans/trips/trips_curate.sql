-- The kept trips with both ends in the city and zoned.
WITH ends AS (
    SELECT *, coalesce((SELECT min(zone_id) FROM zones_load
                        WHERE lon BETWEEN lon_min AND lon_max
                          AND lat BETWEEN lat_min AND lat_max), 0) AS zone_id
    FROM kept_points WHERE point_index = 0 OR is_last
), named AS (
    SELECT ends.*, if(zone_id = 0, 'Out-of-bounds', zone_name) AS zone_name
    FROM ends LEFT JOIN zones_load USING (zone_id)
)
SELECT t.trip_id, call_type, origin_call, origin_stand, t.taxi_id, start_epoch, day_type,
       t.event_time, left(t.event_time::VARCHAR, 7) AS year_month,
       len(points)::INT AS gps_point_count,
       o.lon AS origin_lon, o.lat AS origin_lat, d.lon AS dest_lon, d.lat AS dest_lat,
       o.zone_id AS origin_zone, o.zone_name AS origin_zone_name,
       d.zone_id AS dest_zone, d.zone_name AS dest_zone_name,
       CASE WHEN o.zone_id = 0 THEN 'out_of_bounds' WHEN o.zone_id <= 5 THEN 'commercial'
            WHEN o.zone_id <= 10 THEN 'residential' ELSE 'suburban' END AS zone_type
FROM kept_trips t
JOIN named o ON o.trip_id = t.trip_id AND o.point_index = 0
JOIN named d ON d.trip_id = t.trip_id AND d.is_last
