WITH one (appt1, doctor_id, start1, end1) AS (SELECT appt_id, doctor_id, starts_at, ends_at FROM appointment),
other (appt2, doctor_id, start2, end2) AS (FROM one)
SELECT appt1, appt2, doctor_id, full_name, start1, end1, start2, end2
FROM one JOIN other USING (doctor_id) JOIN doctor USING (doctor_id)
WHERE appt1 < appt2 AND start1 < end2 AND start2 < end1
ORDER BY lower(strip_accents(full_name)), start1, appt1, appt2
