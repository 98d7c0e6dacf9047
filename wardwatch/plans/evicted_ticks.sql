-- Distinct times outside the 15 newest, written back as stored text.
WITH r AS (SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM room_readings),
     d AS (SELECT DISTINCT t FROM r WHERE t IS NOT NULL),
     ticks AS (SELECT t FROM d ORDER BY t DESC LIMIT 15)
SELECT strftime(t, '%Y-%m-%d %H:%M:%S') AS timestamp FROM d WHERE t NOT IN (SELECT t FROM ticks)
