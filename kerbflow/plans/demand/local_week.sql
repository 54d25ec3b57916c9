-- Raw rows in each hour of the local week.
SELECT (i // 24)::INT AS weekday, (i % 24)::INT AS local_hour, count(clock) AS n
FROM range(168) AS hours(i)
LEFT JOIN (SELECT to_timestamp(start_epoch) AT TIME ZONE 'Europe/Lisbon' AS clock
           FROM taxi_trips WHERE start_epoch BETWEEN -62135596800 AND 253402300799)
  ON (isodow(clock) - 1) * 24 + hour(clock) = i
GROUP BY i
