-- Every raw row with its points; null unless the polyline is a non-empty array of number pairs.
SELECT *, if(regexp_full_match(skeleton, '\[\[#,#\](,\[#,#\])*\]') AND json_valid(polyline),
             try_cast(try_cast(polyline AS JSON) AS DOUBLE[][]), NULL) AS points
FROM (SELECT *, regexp_replace(regexp_replace(polyline, '-?\d[-+.\deE]*', '#', 'g'),
                               '\s', '', 'g') AS skeleton
      FROM taxi_trips)
