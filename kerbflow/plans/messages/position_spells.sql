-- Each taxi's last word for each time, and the next time that it reported.
SELECT *, lead(event_time) OVER (PARTITION BY taxi_id ORDER BY event_time) AS next_time
FROM (SELECT * FROM accepted_positions
      QUALIFY msg_id = max(msg_id) OVER (PARTITION BY taxi_id, event_time))
