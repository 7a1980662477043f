SELECT 'patient' AS entity, patient_id AS person_id, full_name, email, phone FROM patient
UNION ALL
SELECT 'doctor', doctor_id, full_name, email, phone FROM doctor
