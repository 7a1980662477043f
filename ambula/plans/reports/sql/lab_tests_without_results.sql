SELECT test_id, patient.full_name AS patient, doctor.full_name AS doctor, test_name, test_date
FROM lab_test JOIN appointment USING (appt_id) JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
WHERE coalesce(len(results), 0) = 0
ORDER BY test_date DESC NULLS LAST, test_id
