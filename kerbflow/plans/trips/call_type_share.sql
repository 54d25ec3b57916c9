-- The share of each call type among all raw rows.
SELECT kind AS call_type, count(trip_id) AS trips,
       count(trip_id) / (SELECT greatest(count(*), 1) FROM taxi_trips) AS share
FROM (VALUES ('A'), ('B'), ('C')) AS kinds(kind)
LEFT JOIN taxi_trips t ON coalesce(t.call_type, 'B') = kind
GROUP BY kind
