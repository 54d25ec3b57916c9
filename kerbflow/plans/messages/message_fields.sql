-- Every message with a map from each JSON key to what its value is usable as.
WITH members AS (
    SELECT log, msg_id, name, json_type(item) AS kind,
           regexp_replace(item ->> '$', '^[[:space:]]+|[[:space:]]+$', '', 'g') AS word
    FROM (SELECT log, msg_id, unnest(json_keys(document)) AS name,
                 unnest(json_extract(document, '$.*')) AS item
          FROM message_documents)
), typed AS (
    SELECT log, msg_id, name,
           if(kind IN ('VARCHAR', 'BIGINT', 'UBIGINT'), nullif(word, ''), NULL) AS words,
           if(regexp_full_match(word, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')
              AND isfinite(try_cast(word AS DOUBLE)), try_cast(word AS DOUBLE), NULL) AS number,
           if(regexp_full_match(words, '-?(0|[1-9]\d*)'), try_cast(word AS BIGINT), NULL) AS whole,
           if(regexp_full_match(
                  word, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[-+]\d\d:\d\d)'),
              try_cast(regexp_replace(word, '(\.\d{3})\d+', '\1') AS TIMESTAMPTZ), NULL)
           AT TIME ZONE 'UTC' AS instant,
           epoch_ms(if(whole BETWEEN -62135596800000 AND 253402300799999, whole, NULL)) AS millis
    FROM members
)
SELECT log, msg_id, shard, received_at, flaw, f
FROM message_documents
LEFT JOIN (SELECT log, msg_id,
                  map(list(name), list(struct_pack(words, number, whole, instant, millis))) AS f
           FROM typed GROUP BY log, msg_id) USING (log, msg_id)
