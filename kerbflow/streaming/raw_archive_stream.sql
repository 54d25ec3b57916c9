-- Every raw ping and request, and whether it is a JSON object.
SELECT if(log = 'gps', 'raw.gps', 'raw.trips') AS topic, msg_id, shard, flaw IS NULL AS archived,
       payload
FROM message_documents
WHERE log IN ('gps', 'request')
