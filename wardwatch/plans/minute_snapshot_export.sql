-- Rows of the per-minute temperature snapshots, with the file tick of each.
SELECT strftime(t, '%Y-%m-%dT%H-%M-%S') AS tick, strftime(t, '%Y-%m-%dT%H:%M:%S') AS timestamp,
       room_id, CAST(temperature AS DOUBLE) AS temperature
FROM (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM room_readings) r
WHERE t IS NOT NULL
