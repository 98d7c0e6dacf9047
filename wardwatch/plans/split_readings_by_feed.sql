-- One long row per stored reading and measure, tagged with its feed.
SELECT timestamp, room_id, 'moisturemate' AS feed, 'humidity' AS measure, humidity AS value FROM room_readings
UNION ALL SELECT timestamp, room_id, 'moisturemate', 'humidity_ratio', humidity_ratio FROM room_readings
UNION ALL SELECT timestamp, room_id, 'carbonsense', 'co2', co2 FROM room_readings
UNION ALL SELECT timestamp, room_id, 'luxmeter', 'light_level', light_level FROM room_readings
UNION ALL SELECT timestamp, room_id, 'smartthermo', 'temperature', temperature FROM room_readings
