-- Every message of the three logs, with its payload as JSON or the reason why it is none.
-- DuckDB also accepts trailing commas and words such as NaN, which are ruled out here.
SELECT *, CASE WHEN coalesce(regexp_full_match(payload, '[[:space:]]*'), true) THEN 'blank'
               WHEN NOT json_valid(payload) OR NOT regexp_matches(payload, '^\s*\{')
                    OR regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'),
                                      '(?i)nan|inf|,\s*[\]}]') THEN 'bad_json' END AS flaw,
       if(flaw IS NULL, payload, '{}')::JSON AS document
FROM (SELECT 'gps' AS log, * FROM gps_messages
      UNION ALL SELECT 'position', * FROM position_messages
      UNION ALL SELECT 'request', * FROM request_messages)
