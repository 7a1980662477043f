WITH visit AS (
    SELECT *,
           (SELECT count(*) FROM prescription AS item WHERE item.appt_id = appointment.appt_id) AS prescriptions,
           (SELECT count(*) FROM lab_test AS item
            WHERE item.appt_id = appointment.appt_id AND coalesce(len(results), 0) = 0) AS open_tests,
           (SELECT sum(amount) FROM billing AS item WHERE item.appt_id = appointment.appt_id) AS billed,
           (SELECT sum(amount) FROM billing AS item
            WHERE item.appt_id = appointment.appt_id AND lower(payment_status) = 'unpaid') AS due,
           starts_at < TIMESTAMP '2025-06-16 12:00:00' AS is_past
    FROM appointment
)
SELECT patient_id, provider_name, count(appt_id) AS appointments_count,
       max(starts_at) FILTER (is_past AND lower(status) = 'completed') AS last_visit,
       min(starts_at) FILTER (NOT is_past AND lower(status) = 'scheduled') AS next_visit,
       coalesce(sum(prescriptions), 0)::BIGINT AS prescriptions_count,
       coalesce(sum(open_tests), 0)::BIGINT AS open_lab_tests,
       coalesce(sum(billed), 0)::DECIMAL(20, 2) AS total_billed,
       coalesce(sum(due), 0)::DECIMAL(20, 2) AS total_due
FROM patient LEFT JOIN insurance_plan USING (plan_id) LEFT JOIN visit USING (patient_id)
GROUP BY ALL
