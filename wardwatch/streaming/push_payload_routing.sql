-- Pushed bodies that are JSON objects with a string room_id, keyed by that room id.
SELECT payload_id, feed AS topic, encode(json_extract_string(body, '$.room_id')) AS msg_key, encode(body) AS msg_value
FROM (SELECT * FROM push_payloads WHERE json_valid(body)) p
WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.room_id') = 'VARCHAR'
