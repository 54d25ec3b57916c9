-- Gravity flows and destination probabilities.
WITH pairs AS (
    SELECT o.zone_id AS origin_zone, d.zone_id AS dest_zone,
           greatest(0.5, coalesce(p.distance_km * 6371.0088 / 6371,
                                  sqrt(o.area_km2 / pi()))) AS distance_km,
           (SELECT beta FROM decay_exponent) AS beta,
           o.population * d.attractiveness * if(o.zone_id = d.zone_id, 0.05, 1) AS pull
    FROM zone_profile o JOIN zone_profile d ON true
    LEFT JOIN zone_proximity p ON p.zone_id = o.zone_id AND p.other_zone = d.zone_id
), chances AS (
    SELECT *, if(sum(flow) OVER origin > 0, flow / sum(flow) OVER origin,
                 1 / count(*) OVER origin) AS probability
    FROM (SELECT * EXCLUDE (pull), pull / pow(distance_km, beta) AS flow FROM pairs)
    WINDOW origin AS (PARTITION BY origin_zone)
)
SELECT *, sum(probability) OVER (PARTITION BY origin_zone ORDER BY dest_zone) AS cumulative
FROM chances
