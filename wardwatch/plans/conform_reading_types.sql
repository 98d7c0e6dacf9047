-- Decoded object records in storage types; unstorable records left out.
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
SELECT record_id, topic, strftime(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') END, '%Y-%m-%d %H:%M:%S') AS timestamp, room_id, CAST(round(TRY_CAST(CAST(humidity AS VARCHAR) AS DECIMAL(38,18)), 6) AS DECIMAL(10,6)) AS humidity, CAST(round(TRY_CAST(CAST(humidity_ratio AS VARCHAR) AS DECIMAL(38,18)), 6) AS DECIMAL(10,6)) AS humidity_ratio, CAST(round(TRY_CAST(CAST(co2 AS VARCHAR) AS DECIMAL(38,18)), 6) AS DECIMAL(10,6)) AS co2, CAST(round(TRY_CAST(CAST(light_level AS VARCHAR) AS DECIMAL(38,18)), 6) AS DECIMAL(10,6)) AS light_level, CAST(round(TRY_CAST(CAST(temperature AS VARCHAR) AS DECIMAL(38,18)), 6) AS DECIMAL(10,6)) AS temperature
FROM decoded
WHERE obj AND NOT ((humidity IS NOT NULL AND (isnan(humidity) OR isinf(humidity) OR abs(round(TRY_CAST(CAST(humidity AS VARCHAR) AS DECIMAL(38,18)), 6)) >= 10000)) OR (humidity_ratio IS NOT NULL AND (isnan(humidity_ratio) OR isinf(humidity_ratio) OR abs(round(TRY_CAST(CAST(humidity_ratio AS VARCHAR) AS DECIMAL(38,18)), 6)) >= 10000)) OR (co2 IS NOT NULL AND (isnan(co2) OR isinf(co2) OR abs(round(TRY_CAST(CAST(co2 AS VARCHAR) AS DECIMAL(38,18)), 6)) >= 10000)) OR (light_level IS NOT NULL AND (isnan(light_level) OR isinf(light_level) OR abs(round(TRY_CAST(CAST(light_level AS VARCHAR) AS DECIMAL(38,18)), 6)) >= 10000)) OR (temperature IS NOT NULL AND (isnan(temperature) OR isinf(temperature) OR abs(round(TRY_CAST(CAST(temperature AS VARCHAR) AS DECIMAL(38,18)), 6)) >= 10000)))
