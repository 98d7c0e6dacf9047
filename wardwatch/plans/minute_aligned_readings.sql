-- One reading per room and minute: the minute's latest, with the row count.
WITH k AS (SELECT *, strftime(date_trunc('minute', t), '%Y-%m-%dT%H:%M:%S') AS tick
           FROM (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM room_readings WHERE room_id IS NOT NULL) r
           WHERE t IS NOT NULL)
SELECT room_id, tick, humidity, humidity_ratio, co2, light_level, temperature, n_readings
FROM (SELECT *, row_number() OVER (PARTITION BY room_id, tick ORDER BY t DESC NULLS LAST, humidity ASC NULLS LAST, humidity_ratio ASC NULLS LAST, co2 ASC NULLS LAST, light_level ASC NULLS LAST, temperature ASC NULLS LAST, timestamp ASC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY room_id, tick) AS n_readings FROM k) x
WHERE rn = 1
