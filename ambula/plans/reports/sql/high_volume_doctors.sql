SELECT doctor_id, full_name, count(*) AS invoices_count, sum(amount)::DECIMAL(20, 2) AS total_billed
FROM billing JOIN appointment USING (appt_id) JOIN doctor USING (doctor_id)
GROUP BY ALL
HAVING count(*) > 3 AND sum(amount) > 500
