-- Complete labelled rows as a feature array and a double label.
SELECT date, [temperature, humidity, light, co2, humidity_ratio] AS features, CAST(occupancy AS DOUBLE) AS label
FROM occupancy_samples
WHERE occupancy IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
  AND light IS NOT NULL AND co2 IS NOT NULL AND humidity_ratio IS NOT NULL
