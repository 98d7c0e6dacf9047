-- Distinct usable readings per ward and hour, with mean measures.
SELECT coalesce(w.ward_name, r.room_id) AS ward, date_trunc('hour', t) AS hour, count(DISTINCT r.room_id) AS rooms, count(*) AS readings,
       avg(CAST(humidity AS DOUBLE)) AS humidity, avg(CAST(humidity_ratio AS DOUBLE)) AS humidity_ratio, avg(CAST(co2 AS DOUBLE)) AS co2,
       avg(CAST(light_level AS DOUBLE)) AS light_level, avg((CAST(temperature AS DOUBLE) - 32) * 5 / 9) AS temperature
FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM room_readings) r
LEFT JOIN wards w ON w.room_id = r.room_id
WHERE r.room_id IS NOT NULL AND t IS NOT NULL
GROUP BY ALL
