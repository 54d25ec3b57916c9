-- The lowest junction that each junction can reach.
WITH RECURSIVE links AS (
    SELECT unnest([from_node, to_node]) AS a, unnest([to_node, from_node]) AS b
    FROM road_edges
    WHERE isfinite(length_m) AND length_m >= 0
      AND from_node IN (SELECT node_id FROM road_nodes)
      AND to_node IN (SELECT node_id FROM road_nodes)
), reached(node_id, origin) AS (
    SELECT node_id, node_id FROM road_nodes
    UNION
    SELECT b, origin FROM reached JOIN links ON a = node_id WHERE origin < b
)
SELECT node_id, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY node_id
