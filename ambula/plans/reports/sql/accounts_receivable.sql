SELECT patient_id, full_name, count(*) AS unpaid_count, sum(amount)::DECIMAL(20, 2) AS total_due
FROM billing JOIN appointment USING (appt_id) JOIN patient USING (patient_id)
WHERE lower(payment_status) = 'unpaid'
GROUP BY ALL
HAVING sum(amount) > 0
ORDER BY total_due DESC, patient_id
