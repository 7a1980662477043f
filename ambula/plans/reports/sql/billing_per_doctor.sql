WITH charge AS (SELECT doctor_id, amount FROM billing JOIN appointment USING (appt_id))
SELECT doctor_id, full_name, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_billed, count(amount) AS invoices_count
FROM doctor LEFT JOIN charge USING (doctor_id)
GROUP BY ALL
