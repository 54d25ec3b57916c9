-- How many trip ends and pings the zones cover.
WITH ends AS (
    SELECT *, -7.8 + east * (-7.4::DOUBLE + 7.8) AS x, 33.4 + north * (33.7::DOUBLE - 33.4) AS y
    FROM kept_points
), spots AS (
    SELECT 'trip_origin' AS point_source, x, y FROM ends WHERE point_index = 0
    UNION ALL SELECT 'trip_dest', x, y FROM ends WHERE is_last
    UNION ALL SELECT 'gps_ping', lon, lat FROM gps_parse WHERE reject_reason IS NULL
), tested AS (
    SELECT point_source,
           x BETWEEN (SELECT min(lon_min) FROM zones_load) AND (SELECT max(lon_max) FROM zones_load)
           AND y BETWEEN (SELECT min(lat_min) FROM zones_load)
                     AND (SELECT max(lat_max) FROM zones_load) AS in_box,
           EXISTS (SELECT 1 FROM zones_load
                   WHERE x BETWEEN lon_min AND lon_max AND y BETWEEN lat_min AND lat_max) AS in_zone
    FROM spots
)
SELECT point_source, count(in_zone) AS points, count(*) FILTER (in_box) AS in_overall_box,
       count(*) FILTER (in_zone) AS in_some_zone,
       in_overall_box / nullif(points, 0) AS box_share,
       in_some_zone / nullif(points, 0) AS zone_share
FROM (VALUES ('trip_origin'), ('trip_dest'), ('gps_ping')) AS sources(point_source)
LEFT JOIN tested USING (point_source)
GROUP BY point_source
