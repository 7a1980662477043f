SELECT bill_id, appt_id, patient.full_name AS patient_name, doctor.full_name AS doctor_name, starts_at,
       billing.* EXCLUDE (bill_id, appt_id)
FROM billing JOIN appointment USING (appt_id) JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
ORDER BY billing_date DESC, bill_id
