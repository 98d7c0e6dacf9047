-- One luxmeter record per usable polled document, from its positionally last measurement.
SELECT response_id, 'luxmeter' AS topic, encode(room_id) AS msg_key,
       to_json({'room_id': room_id, 'timestamp': measurements[-1]['timestamp'], 'light_level': measurements[-1]['light_level']}) AS msg_value
FROM light_responses
WHERE room_id IS NOT NULL AND len(measurements) > 0
