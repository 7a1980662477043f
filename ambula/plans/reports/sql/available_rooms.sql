WITH occupied AS (FROM appointment_room JOIN appointment USING (appt_id) WHERE starts_at::DATE = DATE '2025-06-16')
SELECT room_id, room_name FROM care_room ANTI JOIN occupied USING (room_id)
