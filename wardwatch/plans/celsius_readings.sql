-- Every stored reading with its temperature converted to Celsius.
SELECT timestamp, room_id, temperature, (CAST(temperature AS DOUBLE) - 32) * 5 / 9 AS temperature_c
FROM room_readings
