-- Per decoded room: distinct reading-time texts per feed, and texts present in all four feeds.
WITH raw AS (SELECT record_id, topic, broker_ts, regexp_replace(decode(msg_value), ':\s*NaN', ': null', 'g') AS v FROM feed_messages WHERE topic IN ('moisturemate', 'carbonsense', 'luxmeter', 'smartthermo')),
decoded AS (SELECT record_id, topic, broker_ts,
                   CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.timestamp') END AS timestamp,
                   CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.room_id') END AS room_id
            FROM raw),
per_time AS (SELECT room_id, timestamp,
                    max(CASE WHEN topic = 'moisturemate' THEN 1 ELSE 0 END) AS m, max(CASE WHEN topic = 'carbonsense' THEN 1 ELSE 0 END) AS c,
                    max(CASE WHEN topic = 'luxmeter' THEN 1 ELSE 0 END) AS l, max(CASE WHEN topic = 'smartthermo' THEN 1 ELSE 0 END) AS t
             FROM decoded WHERE room_id IS NOT NULL GROUP BY room_id, timestamp)
SELECT room_id,
       CAST(sum(CASE WHEN timestamp IS NOT NULL THEN m ELSE 0 END) AS BIGINT) AS n_moisture,
       CAST(sum(CASE WHEN timestamp IS NOT NULL THEN c ELSE 0 END) AS BIGINT) AS n_carbon,
       CAST(sum(CASE WHEN timestamp IS NOT NULL THEN l ELSE 0 END) AS BIGINT) AS n_light,
       CAST(sum(CASE WHEN timestamp IS NOT NULL THEN t ELSE 0 END) AS BIGINT) AS n_thermo,
       CAST(sum(CASE WHEN timestamp IS NOT NULL AND m + c + l + t = 4 THEN 1 ELSE 0 END) AS BIGINT) AS n_complete
FROM per_time GROUP BY room_id
