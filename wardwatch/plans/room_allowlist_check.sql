-- Each record with a decoded room: whether the registry lists it, and the error when not.
WITH raw AS (SELECT record_id, topic, broker_ts, regexp_replace(decode(msg_value), ':\s*NaN', ': null', 'g') AS v FROM feed_messages WHERE topic IN ('moisturemate', 'carbonsense', 'luxmeter', 'smartthermo')),
decoded AS (SELECT record_id, topic, broker_ts,
                   CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.timestamp') END AS timestamp,
                   CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.room_id') END AS room_id
            FROM raw)
SELECT record_id, room_id, room_id IN (SELECT room_id FROM wards WHERE room_id IS NOT NULL) AS allowed,
       CASE WHEN room_id IN (SELECT room_id FROM wards WHERE room_id IS NOT NULL) THEN NULL ELSE 'Room ' || room_id || ' not exists!' END AS error
FROM decoded
WHERE room_id IS NOT NULL
