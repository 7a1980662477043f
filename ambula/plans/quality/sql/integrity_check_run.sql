SELECT 'missing_patient' AS check_name, count(*) AS findings FROM appointment ANTI JOIN patient USING (patient_id)
UNION ALL
SELECT 'missing_doctor', count(*) FROM appointment ANTI JOIN doctor USING (doctor_id)
UNION ALL
SELECT 'duplicate_patients', count(*) FROM (SELECT 1 FROM patient GROUP BY patient_id, full_name HAVING count(*) > 1)
UNION ALL
SELECT 'uninsured_patients', count(*) - count(plan_id) FROM patient
UNION ALL
SELECT 'idle_doctors', count(*) FROM doctor ANTI JOIN appointment USING (doctor_id)
UNION ALL
SELECT 'lab_tests_without_results', count(*)
FROM lab_test JOIN appointment USING (appt_id) JOIN patient USING (patient_id) JOIN doctor USING (doctor_id)
WHERE coalesce(len(results), 0) = 0
UNION ALL
SELECT 'overlapping_appointments', count(*)
FROM appointment AS one JOIN appointment AS other USING (doctor_id) JOIN doctor USING (doctor_id)
WHERE one.appt_id < other.appt_id AND one.starts_at < other.ends_at AND other.starts_at < one.ends_at
