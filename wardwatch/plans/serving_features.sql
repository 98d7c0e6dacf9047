-- Each stored reading's feature vector in training order.
SELECT timestamp, room_id,
       [CAST(temperature AS DOUBLE), CAST(humidity AS DOUBLE), CAST(light_level AS DOUBLE),
        CAST(co2 AS DOUBLE), CAST(humidity_ratio AS DOUBLE)] AS features
FROM room_readings
