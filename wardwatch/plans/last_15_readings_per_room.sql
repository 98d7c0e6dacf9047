-- Each room's 15 newest stored readings, ranked from 1 = newest.
SELECT timestamp, room_id, humidity, humidity_ratio, co2, light_level, temperature, CAST(rn AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY t DESC NULLS LAST, humidity ASC NULLS LAST, humidity_ratio ASC NULLS LAST, co2 ASC NULLS LAST, light_level ASC NULLS LAST, temperature ASC NULLS LAST, timestamp ASC NULLS LAST) AS rn
      FROM (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM room_readings WHERE room_id IS NOT NULL) r) x
WHERE rn <= 15
