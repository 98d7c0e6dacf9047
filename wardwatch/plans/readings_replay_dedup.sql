-- Stored readings with fully repeated rows kept once.
SELECT DISTINCT timestamp, room_id, humidity, humidity_ratio, co2, light_level, temperature FROM room_readings
