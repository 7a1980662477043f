SELECT bill_id, appt_id, patient_id, patient.full_name, patient.email, patient.phone, doctor.full_name AS doctor_name,
       starts_at, reason, billing.* EXCLUDE (bill_id, appt_id)
FROM billing JOIN appointment USING (appt_id) JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
