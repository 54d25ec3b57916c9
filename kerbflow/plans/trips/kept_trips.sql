-- The least complete row of each trip id.
SELECT * EXCLUDE (skeleton),
       CASE WHEN start_epoch BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(start_epoch * 1000000) END AS event_time
FROM parsed_trips
WHERE missing_data IS NOT TRUE AND points IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id
                           ORDER BY call_type, origin_call, origin_stand, taxi_id, start_epoch,
                                    day_type, missing_data, polyline) = 1
