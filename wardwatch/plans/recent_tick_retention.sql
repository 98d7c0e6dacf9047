-- Readings whose time is among the 15 newest distinct times over all rooms.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM room_readings),
     ticks AS (SELECT DISTINCT t FROM r WHERE t IS NOT NULL ORDER BY t DESC LIMIT 15)
SELECT timestamp, room_id, humidity, humidity_ratio, co2, light_level, temperature FROM r WHERE t IN (SELECT t FROM ticks)
