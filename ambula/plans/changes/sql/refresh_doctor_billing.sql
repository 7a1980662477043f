WITH change AS (FROM inbox WHERE action IN ('INSERT', 'UPDATE', 'DELETE')),
bill_change AS (
    SELECT DISTINCT ON (bill_id) * FROM change WHERE target = 'billing' AND bill_id IS NOT NULL ORDER BY seq DESC
),
visit_change AS (
    SELECT DISTINCT ON (appt_id) * FROM change WHERE target = 'appointment' AND appt_id IS NOT NULL ORDER BY seq DESC
),
final_bill AS (
    SELECT appt_id, amount FROM billing ANTI JOIN bill_change USING (bill_id)
    UNION ALL
    SELECT appt_id, new_row.amount FROM bill_change WHERE action <> 'DELETE'
),
final_visit AS (
    SELECT appt_id, doctor_id FROM appointment ANTI JOIN visit_change USING (appt_id)
    UNION ALL
    SELECT appt_id, doctor_id FROM visit_change WHERE action <> 'DELETE'
),
after_changes AS (
    SELECT doctor_id, sum(amount) AS billed, count(*) AS bills
    FROM final_bill JOIN final_visit USING (appt_id)
    GROUP BY doctor_id
),
before_changes AS (
    SELECT doctor_id, sum(amount) AS was_billed FROM billing JOIN appointment USING (appt_id) GROUP BY ALL
)
SELECT doctor_id, coalesce(billed, 0)::DECIMAL(20, 2) AS total_billed, coalesce(bills, 0) AS invoices_count,
       (coalesce(billed, 0) - coalesce(was_billed, 0))::DECIMAL(20, 2) AS billed_change
FROM doctor LEFT JOIN after_changes USING (doctor_id) LEFT JOIN before_changes USING (doctor_id)
