SELECT *,
       (SELECT max(starts_at) FROM appointment WHERE appointment.patient_id = patient.patient_id) AS last_start,
       (SELECT coalesce(sum(amount), 0) FROM billing JOIN appointment USING (appt_id)
        WHERE appointment.patient_id = patient.patient_id)::DECIMAL(20, 2) AS total_billed
FROM patient
