SELECT appt_id, starts_at, patient.full_name AS patient_name, doctor.full_name AS doctor_name, reason, status
FROM appointment JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
WHERE starts_at::DATE BETWEEN DATE '2025-06-16' AND DATE '2025-06-23'
ORDER BY starts_at, appt_id
LIMIT 20
