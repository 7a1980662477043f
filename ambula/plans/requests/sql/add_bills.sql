WITH request AS (
    SELECT DISTINCT seq, appt_id, form.amount, form.payment_status, form.payment_method, sent_at::DATE AS billing_date
    FROM inbox
    WHERE action = 'add_bill'
),
judged AS (
    SELECT *,
           CASE WHEN amount < 0 THEN 'Billing amount cannot be negative'
                WHEN appt_id IS NULL OR amount IS NULL OR length(payment_status) > 20 OR length(payment_method) > 50
                THEN 'column'
                WHEN lower(payment_status) NOT IN ('paid', 'unpaid')
                  OR lower(payment_method) NOT IN ('cash', 'card', 'insurance', 'check', 'online') THEN 'check'
                WHEN appt_id NOT IN (SELECT appt_id FROM appointment) THEN 'foreign_key'
           END AS error
    FROM request
)
SELECT seq,
       if(error IS NULL, (SELECT coalesce(max(bill_id), 2000) FROM billing)
                         + row_number() OVER (PARTITION BY error ORDER BY seq), NULL) AS bill_id,
       * EXCLUDE (seq)
FROM judged
