-- The five zones where most trips start.
SELECT row_number() OVER (ORDER BY count(*) DESC, origin_zone)::INT AS zone_rank,
       origin_zone AS zone_id, origin_zone_name AS zone_name, count(*) AS trips,
       count(*) / sum(count(*)) OVER () AS share
FROM trips_curate WHERE origin_zone > 0
GROUP BY origin_zone, origin_zone_name
QUALIFY zone_rank <= 5
