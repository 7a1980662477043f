WITH charge AS (SELECT patient_id, amount FROM billing JOIN appointment USING (appt_id))
SELECT patient_id, full_name, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_billed, count(amount) AS invoices_count
FROM patient LEFT JOIN charge USING (patient_id)
GROUP BY ALL
