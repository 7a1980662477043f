SELECT room_id, coalesce(room_name, 'Unknown') AS room_name, appt_id, patient.full_name AS patient_name,
       doctor.full_name AS doctor_name, starts_at, ends_at, status
FROM (SELECT DISTINCT appt_id, room_id FROM appointment_room) LEFT JOIN care_room USING (room_id)
JOIN appointment USING (appt_id) JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
ORDER BY room_id, starts_at DESC, appt_id
