SELECT bill_id, appt_id, patient_id, patient.full_name, patient.email, patient.phone, address,
       doctor.full_name AS doctor_name, doctor.email AS doctor_email, starts_at, reason,
       billing.* EXCLUDE (bill_id, appt_id), if(lower(payment_status) = 'paid', 'PAID', 'PENDING') AS status
FROM billing JOIN appointment USING (appt_id) JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
