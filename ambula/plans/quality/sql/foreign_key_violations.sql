SELECT 'patient' AS table_name, patient_id::TEXT AS row_key, 'plan_id' AS column_name, plan_id AS missing_id
FROM patient ANTI JOIN insurance_plan USING (plan_id) WHERE plan_id IS NOT NULL
UNION ALL
SELECT 'medication_variant', variant_id::TEXT, 'med_id', med_id
FROM medication_variant ANTI JOIN medication USING (med_id)
UNION ALL
SELECT 'appointment', appt_id::TEXT, 'patient_id', patient_id FROM appointment ANTI JOIN patient USING (patient_id)
UNION ALL
SELECT 'appointment', appt_id::TEXT, 'doctor_id', doctor_id FROM appointment ANTI JOIN doctor USING (doctor_id)
UNION ALL
SELECT 'appointment_room', appt_id || ',' || room_id, 'room_id', room_id
FROM appointment_room ANTI JOIN care_room USING (room_id)
UNION ALL
SELECT 'appointment_room', appt_id || ',' || room_id, 'appt_id', appt_id
FROM appointment_room ANTI JOIN appointment USING (appt_id)
UNION ALL
SELECT 'prescription', rx_id::TEXT, 'variant_id', variant_id
FROM prescription ANTI JOIN medication_variant USING (variant_id)
UNION ALL
SELECT 'prescription', rx_id::TEXT, 'appt_id', appt_id FROM prescription ANTI JOIN appointment USING (appt_id)
UNION ALL
SELECT 'billing', bill_id::TEXT, 'appt_id', appt_id FROM billing ANTI JOIN appointment USING (appt_id)
UNION ALL
SELECT 'lab_test', test_id::TEXT, 'appt_id', appt_id FROM lab_test ANTI JOIN appointment USING (appt_id)
