-- Messages per shard, hour of arrival and outcome.
SELECT shard, date_trunc('hour', received_at) AS hour_start, outcome, count(*) AS messages
FROM screened_pings
GROUP BY ALL
