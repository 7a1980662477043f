SELECT patient_id, full_name, email, phone FROM patient
