SELECT doctor_id, full_name FROM doctor ANTI JOIN appointment USING (doctor_id)
