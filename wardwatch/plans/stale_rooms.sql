-- Rooms whose latest reading is more than 15 minutes behind the newest reading of any room.
WITH r AS (SELECT room_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM room_readings),
     last AS (SELECT room_id, max(t) AS last_t FROM r WHERE room_id IS NOT NULL AND t IS NOT NULL GROUP BY room_id),
     newest AS (SELECT max(t) AS n FROM r WHERE room_id IS NOT NULL AND t IS NOT NULL)
SELECT room_id, strftime(last_t, '%Y-%m-%d %H:%M:%S') AS last_seen,
       (epoch_us(n) - epoch_us(last_t)) / 60e6 AS minutes_behind
FROM last, newest
WHERE (epoch_us(n) - epoch_us(last_t)) / 60e6 > 15
