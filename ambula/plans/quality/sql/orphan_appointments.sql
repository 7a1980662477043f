SELECT appt_id, 'patient' AS parent, patient_id AS missing_id, starts_at
FROM appointment ANTI JOIN patient USING (patient_id)
UNION ALL
SELECT appt_id, 'doctor', doctor_id, starts_at FROM appointment ANTI JOIN doctor USING (doctor_id)
