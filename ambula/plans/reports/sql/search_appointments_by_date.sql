SELECT appt_id, patient.full_name AS patient_name, doctor.full_name AS doctor_name, starts_at, status
FROM appointment JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
WHERE starts_at::DATE = DATE '2025-06-16'
ORDER BY starts_at DESC, appt_id
