WITH written (table_name, month, id) AS (
    SELECT 'appointment', strftime(starts_at, '%Y-%m'), appt_id FROM appointment
    UNION ALL SELECT 'billing', strftime(billing_date, '%Y-%m'), bill_id FROM billing
    UNION ALL SELECT 'lab_test', strftime(test_date, '%Y-%m'), test_id FROM lab_test
    UNION ALL SELECT 'insurance_plan', NULL, plan_id FROM insurance_plan
    UNION ALL SELECT 'medication', NULL, med_id FROM medication
    UNION ALL SELECT 'medication_variant', NULL, variant_id FROM medication_variant
    UNION ALL SELECT 'care_room', NULL, room_id FROM care_room
    UNION ALL SELECT 'doctor', NULL, doctor_id FROM doctor
    UNION ALL SELECT 'patient', NULL, patient_id FROM patient
    UNION ALL SELECT 'appointment_room', NULL, appt_id FROM appointment_room
    UNION ALL SELECT 'prescription', NULL, rx_id FROM prescription
)
SELECT table_name, month, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id FROM written GROUP BY ALL
