-- Full outer join of the four decoded feeds on exact (time text, room).
-- DuckDB cannot read NaN in JSON: NaN measures are blanked for parsing and
-- recognised from the raw text instead.
WITH raw AS (SELECT record_id, topic, broker_ts, msg_value, decode(msg_value) AS t FROM feed_messages),
parsed AS (SELECT *, regexp_replace(t, ':\s*NaN', ': null', 'g') AS v FROM raw),
checked AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM parsed),
flagged AS (SELECT *, j IS NOT NULL AS obj FROM checked),
decoded AS (
  SELECT record_id, topic, broker_ts, msg_value, obj,
         CASE WHEN obj AND topic IN ('moisturemate', 'carbonsense', 'luxmeter', 'smartthermo') THEN json_extract_string(j, '$.timestamp') END AS timestamp,
         CASE WHEN obj AND topic IN ('moisturemate', 'carbonsense', 'luxmeter', 'smartthermo') THEN json_extract_string(j, '$.room_id') END AS room_id,
         CASE WHEN obj AND topic = 'moisturemate' THEN CASE WHEN regexp_matches(t, '"humidity"\s*:\s*NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(j, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.humidity') AS DOUBLE) END END AS humidity,
         CASE WHEN obj AND topic = 'moisturemate' THEN CASE WHEN regexp_matches(t, '"humidity_ratio"\s*:\s*NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(j, '$.humidity_ratio') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.humidity_ratio') AS DOUBLE) END END AS humidity_ratio,
         CASE WHEN obj AND topic = 'carbonsense' THEN CASE WHEN regexp_matches(t, '"co2"\s*:\s*NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(j, '$.co2') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.co2') AS DOUBLE) END END AS co2,
         CASE WHEN obj AND topic = 'luxmeter' THEN CASE WHEN regexp_matches(t, '"light_level"\s*:\s*NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(j, '$.light_level') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.light_level') AS DOUBLE) END END AS light_level,
         CASE WHEN obj AND topic = 'smartthermo' THEN CASE WHEN regexp_matches(t, '"temperature"\s*:\s*NaN') THEN CAST('NaN' AS DOUBLE) WHEN json_type(j, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.temperature') AS DOUBLE) END END AS temperature
  FROM flagged)
SELECT timestamp, room_id, humidity, humidity_ratio, co2, light_level, temperature FROM (SELECT timestamp, room_id, humidity, humidity_ratio FROM decoded WHERE topic = 'moisturemate' AND timestamp IS NOT NULL AND room_id IS NOT NULL) m
FULL JOIN (SELECT timestamp, room_id, co2 FROM decoded WHERE topic = 'carbonsense' AND timestamp IS NOT NULL AND room_id IS NOT NULL) c USING (timestamp, room_id)
FULL JOIN (SELECT timestamp, room_id, light_level FROM decoded WHERE topic = 'luxmeter' AND timestamp IS NOT NULL AND room_id IS NOT NULL) l USING (timestamp, room_id)
FULL JOIN (SELECT timestamp, room_id, temperature FROM decoded WHERE topic = 'smartthermo' AND timestamp IS NOT NULL AND room_id IS NOT NULL) s USING (timestamp, room_id)
