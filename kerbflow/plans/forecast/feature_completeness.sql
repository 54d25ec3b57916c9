-- Rows, nulls and missing weather in each month of the feature table.
SELECT *, null_rows = 0 AND abs(row_count - expected_rows) <= 0.1 * expected_rows AS passed
FROM (SELECT strftime(slot_start, '%Y-%m') AS year_month, count(*) AS row_count,
             (SELECT count(*) FROM zones_load)
             * max(day(last_day(slot_start))) * 48 AS expected_rows,
             count(*) FILTER (list_count(cells) < len(cells)) AS null_rows,
             count(*) FILTER (trip_count = 0) AS empty_rows, sum(trip_count)::BIGINT AS trips,
             count(*) - count(observed_at) AS rows_without_weather
      FROM (SELECT *, list_value(unpack(COLUMNS(*)::VARCHAR)) AS cells FROM demand_features)
      LEFT JOIN weather_hours ON observed_at = date_trunc('hour', slot_start)
      GROUP BY year_month)
