WITH charge AS (SELECT doctor_id, amount FROM billing JOIN appointment USING (appt_id)),
earned AS (
    SELECT doctor_id, full_name, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_billed
    FROM doctor LEFT JOIN charge USING (doctor_id)
    GROUP BY ALL
)
SELECT *, (SELECT 1 + count(*) FROM earned AS other WHERE other.total_billed > earned.total_billed)::INT AS billing_rank
FROM earned
