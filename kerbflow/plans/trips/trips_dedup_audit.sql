-- What cleaning and deduplication do with each raw row.
WITH flawed AS (
    SELECT *, CASE WHEN missing_data THEN 'missing_data'
                   WHEN polyline IS NULL OR polyline IN ('', '[]') THEN 'empty_polyline'
                   WHEN points IS NULL THEN 'bad_polyline' END AS flaw
    FROM parsed_trips
), accounted AS (
    SELECT trip_id, CASE WHEN flaw IS NOT NULL THEN flaw
                         WHEN row_number() OVER versions = 1 THEN 'kept'
                         WHEN rank() OVER versions = 1 THEN 'exact_repeat'
                         ELSE 'conflicting_repeat' END AS outcome
    FROM flawed
    WINDOW versions AS (PARTITION BY trip_id, flaw
                        ORDER BY call_type, origin_call, origin_stand, taxi_id, start_epoch,
                                 day_type, missing_data, polyline)
)
SELECT outcome, count(trip_id) AS row_count, count(DISTINCT trip_id) AS trip_ids
FROM (VALUES ('missing_data'), ('empty_polyline'), ('bad_polyline'), ('kept'), ('exact_repeat'),
             ('conflicting_repeat')) AS outcomes(outcome)
LEFT JOIN accounted USING (outcome)
GROUP BY outcome
