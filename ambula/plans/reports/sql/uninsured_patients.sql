SELECT patient_id, full_name FROM patient WHERE plan_id IS NULL
