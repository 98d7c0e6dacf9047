-- Every labelled row with its declared columns.
SELECT date, temperature, humidity, light, co2, humidity_ratio, occupancy FROM occupancy_samples
