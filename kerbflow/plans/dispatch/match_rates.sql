-- Dispatch quality per day and zone.
SELECT requested_at::DATE AS request_date, origin_zone, count(*) AS requests,
       count(taxi_id) AS matched, count(*) FILTER (fallback_rank = 0) AS matched_in_zone,
       matched_in_zone / nullif(count(taxi_id), 0) AS in_zone_share,
       avg((taxi_id IS NULL)::INT) AS unmatched_rate, avg(eta_seconds) AS mean_eta_seconds
FROM match_with_fallback
GROUP BY request_date, origin_zone
