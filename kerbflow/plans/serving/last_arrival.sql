-- When either log took its latest message.
SELECT greatest((SELECT max(received_at) FROM position_messages),
                (SELECT max(received_at) FROM request_messages)) AS now
