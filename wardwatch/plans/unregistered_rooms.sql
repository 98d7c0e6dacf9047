-- Decoded room ids missing from the registry, with record counts and first and last broker times.
WITH raw AS (SELECT record_id, topic, broker_ts, regexp_replace(decode(msg_value), ':\s*NaN', ': null', 'g') AS v FROM feed_messages WHERE topic IN ('moisturemate', 'carbonsense', 'luxmeter', 'smartthermo')),
decoded AS (SELECT record_id, topic, broker_ts,
                   CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.timestamp') END AS timestamp,
                   CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.room_id') END AS room_id
            FROM raw)
SELECT room_id, count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM decoded
WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM wards WHERE room_id IS NOT NULL)
GROUP BY room_id
