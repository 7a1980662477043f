WITH request AS (
    SELECT DISTINCT seq, appt_id, form.amount, 'unpaid' AS payment_status, form.payment_method,
           sent_at::DATE AS billing_date
    FROM inbox
    WHERE action = 'bill_appointment'
),
judged AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM appointment WHERE appointment.appt_id = request.appt_id)
                THEN 'Appointment does not exist'
                WHEN amount < 0 THEN 'Billing amount cannot be negative'
                WHEN amount IS NULL OR length(payment_method) > 50 THEN 'column'
                WHEN lower(payment_method) NOT IN ('cash', 'card', 'insurance', 'check', 'online') THEN 'check'
           END AS error
    FROM request
)
SELECT seq,
       if(error IS NULL, (SELECT coalesce(max(bill_id), 2000) FROM billing)
                         + row_number() OVER (PARTITION BY error ORDER BY seq), NULL) AS bill_id,
       * EXCLUDE (seq)
FROM judged
