-- All trips numbered in time order.
SELECT trip_id, event_time,
       row_number() OVER (ORDER BY event_time NULLS LAST, trip_id) AS sequence_id
FROM kept_trips
