-- The mean is rounded in integer arithmetic, because avg would give a double.
WITH worked AS (
    SELECT doctor_id, sum(date_sub('minute', starts_at, ends_at)) AS minutes, count(ends_at) AS visits
    FROM appointment
    GROUP BY doctor_id
)
SELECT doctor_id, full_name,
       ((sign(minutes) * ((abs(minutes) * 20000 + visits) // (2 * visits)))::BIGINT * 0.0001)::DECIMAL(14, 4)
           AS avg_duration_min
FROM worked JOIN doctor USING (doctor_id)
WHERE visits > 0
ORDER BY avg_duration_min DESC, doctor_id
