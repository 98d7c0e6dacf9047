-- Records counted per topic by their first defect.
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
  FROM flagged),
classified AS (SELECT topic, CASE WHEN NOT obj THEN 'not_json' WHEN room_id IS NULL THEN 'no_room'
  WHEN CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') END IS NULL THEN 'bad_time'
  WHEN (topic = 'moisturemate' AND (humidity IS NULL OR isnan(humidity) OR abs(humidity) >= 10000 OR humidity_ratio IS NULL OR isnan(humidity_ratio) OR abs(humidity_ratio) >= 10000)) OR (topic = 'carbonsense' AND (co2 IS NULL OR isnan(co2) OR abs(co2) >= 10000)) OR (topic = 'luxmeter' AND (light_level IS NULL OR isnan(light_level) OR abs(light_level) >= 10000)) OR (topic = 'smartthermo' AND (temperature IS NULL OR isnan(temperature) OR abs(temperature) >= 10000)) THEN 'bad_measure'
  WHEN room_id NOT IN (SELECT room_id FROM wards WHERE room_id IS NOT NULL) THEN 'unknown_room' ELSE 'ok' END AS reason FROM decoded)
SELECT topic, reason, count(*) AS messages FROM classified GROUP BY topic, reason
