-- The junctions nearest to both ends of every trip, found by trying them all.
WITH nearest AS (
    SELECT trip_id, is_origin,
           min({'metres': 1000 * 2 * 6371 * asin(sqrt(
                pow(sin(radians(lat - y) / 2), 2)
                + cos(radians(y)) * cos(radians(lat))
                  * pow(sin(radians(lon - x) / 2), 2))), 'node': node_id}) AS best
    FROM (SELECT trip_id, unnest([true, false]) AS is_origin, unnest([origin_lon, dest_lon]) AS x,
                 unnest([origin_lat, dest_lat]) AS y
          FROM trips_curate)
    JOIN road_nodes ON isfinite(lon) AND isfinite(lat)
    GROUP BY trip_id, is_origin
)
SELECT trip_id, o.best.node AS origin_node, d.best.node AS dest_node,
       o.best.metres AS origin_snap_m, d.best.metres AS dest_snap_m
FROM nearest o JOIN nearest d USING (trip_id)
WHERE o.is_origin AND NOT d.is_origin
