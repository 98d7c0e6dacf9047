-- The distinct display names of the reporting rooms.
SELECT DISTINCT coalesce(w.ward_name, r.room_id) AS room_id
FROM (SELECT DISTINCT room_id FROM room_readings WHERE room_id IS NOT NULL) r
LEFT JOIN wards w ON w.room_id = r.room_id
