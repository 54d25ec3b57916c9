-- The three zones with the most requests in the last day.
SELECT row_number() OVER (ORDER BY pending_requests DESC, zone_id)::INT AS zone_rank, *
FROM (SELECT zone_id, zone_name, sum(pending_requests)::BIGINT AS pending_requests,
             max(ratio) AS peak_ratio
      FROM zone_demand_backfill JOIN zones_load USING (zone_id)
      WHERE window_start > (SELECT now FROM last_arrival) - INTERVAL 1 DAY
      GROUP BY zone_id, zone_name)
WHERE pending_requests > 0
QUALIFY zone_rank <= 3
