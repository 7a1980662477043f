SELECT *, (SELECT count(*) FROM appointment_room AS link WHERE link.room_id = care_room.room_id) AS appointments_count,
       if(room_id IN (SELECT room_id FROM appointment_room), 'In Use', 'Free') AS occupancy
FROM care_room
ORDER BY room_id
