-- Every labelled row with its seeded-hash split; null dates train.
SELECT date, temperature, humidity, light, co2, humidity_ratio, occupancy,
       CASE WHEN substr(md5('42|' || date), 1, 8) < '1999999a' THEN 'test' ELSE 'train' END AS split
FROM occupancy_samples
