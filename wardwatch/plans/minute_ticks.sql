-- Each distinct stored time text with its minute tick in device format.
SELECT timestamp, strftime(date_trunc('minute', CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END), '%Y-%m-%dT%H:%M:%S') AS tick
FROM (SELECT DISTINCT timestamp FROM room_readings WHERE timestamp IS NOT NULL) d
