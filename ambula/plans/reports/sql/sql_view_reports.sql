WITH charge AS (SELECT patient_id, doctor_id, amount FROM billing JOIN appointment USING (appt_id)),
worked AS (
    SELECT doctor_id, sum(date_sub('minute', starts_at, ends_at)) AS minutes, count(*) AS visits
    FROM appointment
    WHERE ends_at IS NOT NULL
    GROUP BY doctor_id
),
pace AS (
    SELECT doctor_id, (sign(minutes) * ((abs(minutes) * 20000 + visits) // (2 * visits)))::BIGINT * 0.0001 AS mean
    FROM worked
)
SELECT 'patients_billed_over' AS report, patient_id AS entity_id, full_name AS name,
       sum(amount)::DECIMAL(24, 4) AS measure
FROM charge JOIN patient USING (patient_id) GROUP BY ALL HAVING sum(amount) > 300
UNION ALL
SELECT 'doctors_with_long_visits', doctor_id, full_name, mean::DECIMAL(24, 4)
FROM pace JOIN doctor USING (doctor_id) WHERE mean > 20
UNION ALL
SELECT 'medications_prescribed_over', med_id, med_name, count(*)::DECIMAL(24, 4)
FROM prescription JOIN medication_variant USING (variant_id) JOIN medication USING (med_id)
GROUP BY ALL HAVING count(*) > 2
UNION ALL
SELECT 'high_volume_doctors', doctor_id, full_name, sum(amount)::DECIMAL(24, 4)
FROM charge JOIN doctor USING (doctor_id) GROUP BY ALL HAVING count(*) > 3 AND sum(amount) > 500
