-- Room-time keys with two or more different stored readings.
SELECT timestamp, room_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS copies
FROM (SELECT timestamp, room_id, humidity, humidity_ratio, co2, light_level, temperature, count(*) AS n FROM room_readings
      WHERE timestamp IS NOT NULL AND room_id IS NOT NULL
      GROUP BY timestamp, room_id, humidity, humidity_ratio, co2, light_level, temperature) v
GROUP BY timestamp, room_id
HAVING count(*) >= 2
