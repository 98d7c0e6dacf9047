-- Each stored room id with its ward display name, unmapped ids unchanged.
SELECT r.room_id, coalesce(w.ward_name, r.room_id) AS ward_name
FROM (SELECT DISTINCT room_id FROM room_readings WHERE room_id IS NOT NULL) r
LEFT JOIN wards w ON w.room_id = r.room_id
