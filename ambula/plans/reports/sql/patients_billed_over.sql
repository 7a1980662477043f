SELECT patient_id, full_name, sum(amount)::DECIMAL(20, 2) AS total_billed, count(*) AS invoices_count
FROM billing JOIN appointment USING (appt_id) JOIN patient USING (patient_id)
GROUP BY ALL
HAVING sum(amount) > 300
