SELECT appt_id, room_id, patient.full_name AS patient_name, doctor.full_name AS doctor_name, room_name,
       starts_at, ends_at
FROM appointment_room JOIN care_room USING (room_id)
JOIN appointment USING (appt_id) JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
ORDER BY starts_at, appt_id, room_id
LIMIT 20
