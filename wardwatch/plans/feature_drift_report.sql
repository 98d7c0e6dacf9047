-- Per feature: counts, means and the Kolmogorov-Smirnov distance of training and stored values.
WITH long AS (
  SELECT unnest(['temperature', 'humidity', 'light', 'co2', 'humidity_ratio']) AS feature, unnest([temperature, humidity, light, co2, humidity_ratio]) AS v, 1 AS train FROM occupancy_samples
  UNION ALL
  SELECT unnest(['temperature', 'humidity', 'light', 'co2', 'humidity_ratio']), unnest([CAST(temperature AS DOUBLE), CAST(humidity AS DOUBLE), CAST(light_level AS DOUBLE), CAST(co2 AS DOUBLE), CAST(humidity_ratio AS DOUBLE)]), 0 FROM room_readings),
sound AS (SELECT feature, train, CASE WHEN isfinite(v) THEN v END AS v FROM long),
totals AS (SELECT feature, count(v) FILTER (train = 1) AS n_train, count(v) FILTER (train = 0) AS n_serving,
                  count(*) FILTER (train = 1 AND v IS NULL) AS missing_train, count(*) FILTER (train = 0 AND v IS NULL) AS missing_serving,
                  avg(v) FILTER (train = 1) AS mean_train, avg(v) FILTER (train = 0) AS mean_serving FROM sound GROUP BY feature),
steps AS (SELECT feature, sum(train) OVER up AS below_train, sum(1 - train) OVER up AS below_serving FROM sound WHERE v IS NOT NULL
          WINDOW up AS (PARTITION BY feature ORDER BY v RANGE UNBOUNDED PRECEDING))
SELECT feature, n_train, n_serving, missing_train, missing_serving, mean_train, mean_serving, max(abs(below_train / n_train - below_serving / n_serving)) AS distance
FROM totals LEFT JOIN steps USING (feature) GROUP BY ALL
