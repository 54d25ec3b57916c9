-- Silences of over 90 seconds.
SELECT taxi_id, event_time AS gap_start, next_time AS gap_end,
       (epoch_ms(next_time) - epoch_ms(event_time)) / 1000 AS gap_seconds, zone_id AS last_zone,
       lower(status) = 'offline' AS signed_off
FROM position_spells
WHERE gap_seconds > 90
