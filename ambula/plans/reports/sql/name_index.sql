SELECT doctor_id, full_name FROM doctor
