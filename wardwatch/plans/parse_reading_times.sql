-- Each distinct decoded reading-time text with its strictly parsed time.
-- (NaN measures are blanked first: this reader only needs the text fields.)
WITH raw AS (SELECT record_id, topic, broker_ts, regexp_replace(decode(msg_value), ':\s*NaN', ': null', 'g') AS v FROM feed_messages WHERE topic IN ('moisturemate', 'carbonsense', 'luxmeter', 'smartthermo')),
decoded AS (SELECT record_id, topic, broker_ts,
                   CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.timestamp') END AS timestamp,
                   CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.room_id') END AS room_id
            FROM raw)
SELECT timestamp AS timestamp_text,
       CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') END AS event_time
FROM (SELECT DISTINCT timestamp FROM decoded WHERE timestamp IS NOT NULL) t
