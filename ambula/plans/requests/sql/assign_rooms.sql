WITH request AS (SELECT DISTINCT seq, appt_id, room_id FROM inbox WHERE action = 'assign_room')
SELECT *,
       CASE WHEN appt_id IS NULL OR room_id IS NULL THEN 'column'
            WHEN EXISTS (FROM appointment_room AS link
                         WHERE link.appt_id = request.appt_id AND link.room_id = request.room_id) THEN 'duplicate'
            WHEN appt_id NOT IN (SELECT appt_id FROM appointment)
              OR room_id NOT IN (SELECT room_id FROM care_room) THEN 'foreign_key'
            WHEN seq > min(seq) OVER (PARTITION BY appt_id, room_id) THEN 'duplicate'
       END AS error
FROM request
