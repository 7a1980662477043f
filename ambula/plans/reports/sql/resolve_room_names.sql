SELECT DISTINCT room_id, coalesce(room_name, 'Unknown') AS room_name
FROM appointment_room LEFT JOIN care_room USING (room_id)
