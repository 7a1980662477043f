SELECT appt_id, patient.full_name AS patient, doctor.full_name AS doctor, starts_at, ends_at, status
FROM appointment JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
WHERE starts_at >= TIMESTAMP '2025-06-16 12:00:00' AND starts_at < TIMESTAMP '2025-06-23 12:00:00'
ORDER BY starts_at, appt_id
