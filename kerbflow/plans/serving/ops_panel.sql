-- Stored positions and today's served trips per zone, and under zone 0 for the city.
WITH fleet AS (
    SELECT coalesce(zone_id, 0) AS zone_id, count(taxi_id) AS positions,
           count(DISTINCT taxi_id) AS taxis
    FROM zones_load LEFT JOIN position_store_upsert USING (zone_id)
    GROUP BY ROLLUP (zone_id)
), served AS (
    SELECT coalesce(zone_id, 0) AS zone_id, count(taxi_id) AS trips_today,
           avg(eta_seconds) AS mean_eta_seconds, avg((fallback_rank = 0)::INT) AS in_zone_share
    FROM zones_load
    LEFT JOIN (SELECT * FROM match_with_fallback
               WHERE requested_at::DATE = (SELECT now::DATE FROM last_arrival))
      ON origin_zone = zone_id
    GROUP BY ROLLUP (zone_id)
)
SELECT * FROM fleet JOIN served USING (zone_id)
