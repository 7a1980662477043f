SELECT appt_id, patient.full_name AS patient_name, doctor.full_name AS doctor_name, starts_at, ends_at, status, reason
FROM appointment JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
ORDER BY starts_at DESC, appt_id
