-- Four topic records per stored reading with a room, keyed by the room id;
-- measures are written as stored, with their six decimals.
SELECT 'moisturemate' AS topic, encode(room_id) AS msg_key, '{' || '"timestamp":' || coalesce(CAST(to_json(timestamp) AS VARCHAR), 'null') || ',' || '"room_id":' || coalesce(CAST(to_json(room_id) AS VARCHAR), 'null') || ',' || '"humidity":' || coalesce(CAST(humidity AS VARCHAR), 'null') || ',' || '"humidity_ratio":' || coalesce(CAST(humidity_ratio AS VARCHAR), 'null') || '}' AS msg_value
FROM room_readings WHERE room_id IS NOT NULL
UNION ALL
SELECT 'carbonsense' AS topic, encode(room_id) AS msg_key, '{' || '"timestamp":' || coalesce(CAST(to_json(timestamp) AS VARCHAR), 'null') || ',' || '"room_id":' || coalesce(CAST(to_json(room_id) AS VARCHAR), 'null') || ',' || '"co2":' || coalesce(CAST(co2 AS VARCHAR), 'null') || '}' AS msg_value
FROM room_readings WHERE room_id IS NOT NULL
UNION ALL
SELECT 'luxmeter' AS topic, encode(room_id) AS msg_key, '{' || '"room_id":' || coalesce(CAST(to_json(room_id) AS VARCHAR), 'null') || ',' || '"timestamp":' || coalesce(CAST(to_json(timestamp) AS VARCHAR), 'null') || ',' || '"light_level":' || coalesce(CAST(light_level AS VARCHAR), 'null') || '}' AS msg_value
FROM room_readings WHERE room_id IS NOT NULL
UNION ALL
SELECT 'smartthermo' AS topic, encode(room_id) AS msg_key, '{' || '"timestamp":' || coalesce(CAST(to_json(timestamp) AS VARCHAR), 'null') || ',' || '"room_id":' || coalesce(CAST(to_json(room_id) AS VARCHAR), 'null') || ',' || '"temperature":' || coalesce(CAST(temperature AS VARCHAR), 'null') || '}' AS msg_value
FROM room_readings WHERE room_id IS NOT NULL
