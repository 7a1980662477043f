SELECT 'insurance_plan' AS table_name, plan_id AS row_id, 'chk_provider_name' AS rule
FROM insurance_plan WHERE provider_name = ''
UNION ALL
SELECT 'medication_variant', variant_id, 'chk_mv_strength' FROM medication_variant WHERE strength = ''
UNION ALL
SELECT 'patient', patient_id, 'chk_patient_email' FROM patient WHERE NOT regexp_matches(email, '(?s)@.*[.]')
UNION ALL
SELECT 'doctor', doctor_id, 'chk_doctor_email' FROM doctor WHERE NOT regexp_matches(email, '(?s)@.*[.]')
UNION ALL
SELECT 'appointment', appt_id, 'chk_appt_status'
FROM appointment WHERE lower(status) NOT IN ('scheduled', 'completed', 'cancelled')
UNION ALL
SELECT 'appointment', appt_id, 'chk_appt_time' FROM appointment WHERE ends_at < starts_at
UNION ALL
SELECT 'prescription', rx_id, 'chk_rx_quantity' FROM prescription WHERE quantity < 0
UNION ALL
SELECT 'prescription', rx_id, 'chk_rx_route'
FROM prescription
WHERE lower(route) NOT IN ('oral', 'intravenous', 'intramuscular', 'topical', 'inhalation', 'subcutaneous')
UNION ALL
SELECT 'billing', bill_id, 'chk_billing_amount' FROM billing WHERE amount < 0
UNION ALL
SELECT 'billing', bill_id, 'chk_billing_status' FROM billing WHERE lower(payment_status) NOT IN ('paid', 'unpaid')
UNION ALL
SELECT 'billing', bill_id, 'chk_billing_method'
FROM billing WHERE lower(payment_method) NOT IN ('cash', 'card', 'insurance', 'check', 'online')
UNION ALL
SELECT 'lab_test', test_id, 'chk_test_status' FROM lab_test WHERE lower(status) NOT IN ('pending', 'completed')
