-- Each non-error light document's positionally last measurement.
SELECT response_id, room_id, measurements[-1]['timestamp'] AS timestamp, measurements[-1]['light_level'] AS light_level
FROM light_responses
WHERE room_id IS NOT NULL AND len(measurements) > 0
