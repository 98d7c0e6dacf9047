-- Latest readings of the rooms of the first ward by name, with ward names and Celsius.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY t DESC NULLS LAST, humidity ASC NULLS LAST, humidity_ratio ASC NULLS LAST, co2 ASC NULLS LAST, light_level ASC NULLS LAST, temperature ASC NULLS LAST, timestamp ASC NULLS LAST) AS rn
                 FROM (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM room_readings WHERE room_id IS NOT NULL) r) x
  WHERE rn = 1),
named AS (SELECT l.*, coalesce(w.ward_name, l.room_id) AS display FROM latest l LEFT JOIN wards w ON w.room_id = l.room_id)
SELECT room_id AS source_room_id, timestamp, display AS room_id,
       CAST(humidity AS DOUBLE) AS humidity, CAST(humidity_ratio AS DOUBLE) AS humidity_ratio,
       CAST(co2 AS DOUBLE) AS co2, CAST(light_level AS DOUBLE) AS light_level,
       (CAST(temperature AS DOUBLE) - 32) * 5 / 9 AS temperature
FROM named
WHERE display = (SELECT min(display) FROM named)
