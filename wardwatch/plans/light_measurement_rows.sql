-- Every measurement of every light document with its 1-based position.
SELECT response_id, CAST(pos AS INTEGER) AS pos, room_id, m['timestamp'] AS timestamp, m['light_level'] AS light_level
FROM (SELECT response_id, room_id, unnest(measurements) AS m, unnest(generate_series(1, len(measurements))) AS pos
      FROM light_responses WHERE len(measurements) > 0) x
