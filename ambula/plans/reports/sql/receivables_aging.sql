WITH owed AS (
    SELECT plan_id, patient_id, amount, DATE '2025-06-16' - billing_date AS age
    FROM billing JOIN appointment USING (appt_id) JOIN patient USING (patient_id)
    WHERE lower(payment_status) = 'unpaid'
)
SELECT plan_id,
       CASE WHEN age > 90 THEN 'over 90' WHEN age > 60 THEN '61-90'
            WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_band,
       provider_name, count(*) AS unpaid_count, count(DISTINCT patient_id) AS patients_count,
       sum(amount)::DECIMAL(20, 2) AS total_due
FROM owed LEFT JOIN insurance_plan USING (plan_id)
GROUP BY ALL
