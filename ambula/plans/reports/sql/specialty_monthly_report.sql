WITH practised AS (
    SELECT DISTINCT * FROM (SELECT doctor_id, unnest(specialties) AS specialty FROM doctor) WHERE specialty IS NOT NULL
),
visit AS (
    SELECT specialty, unnest([strftime(starts_at, '%Y-%m'), 'all']) AS month, patient_id, status,
           (SELECT sum(amount) FROM billing WHERE billing.appt_id = appointment.appt_id) AS billed
    FROM appointment JOIN doctor USING (doctor_id) LEFT JOIN practised USING (doctor_id)
)
SELECT specialty, month, count(*) AS appointments_count, count(DISTINCT patient_id) AS patients_count,
       ((count(*) FILTER (lower(status) = 'completed') * 2000 + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(4, 1)
           AS completion_rate,
       coalesce(sum(billed), 0)::DECIMAL(20, 2) AS total_billed
FROM visit
GROUP BY ALL
