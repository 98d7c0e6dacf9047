-- Per room and day, minutes with a stored reading and their share of the day.
SELECT room_id, CAST(t AS DATE) AS day, count(DISTINCT date_trunc('minute', t)) AS minutes,
       count(DISTINCT date_trunc('minute', t)) / 1440.0 AS uptime
FROM (SELECT room_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM room_readings) r
WHERE room_id IS NOT NULL AND t IS NOT NULL
GROUP BY room_id, CAST(t AS DATE)
