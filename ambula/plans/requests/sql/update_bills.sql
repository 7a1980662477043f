WITH edited AS (
    SELECT bill_id, count(DISTINCT seq) AS edits, arg_max_null(form, seq) AS latest
    FROM inbox
    WHERE action = 'update_bill' AND form.amount >= 0
      AND coalesce(lower(form.payment_status) IN ('paid', 'unpaid'), true)
      AND coalesce(lower(form.payment_method) IN ('cash', 'card', 'insurance', 'check', 'online'), true)
    GROUP BY bill_id
)
SELECT bill_id, appt_id,
       if(edits > 0, latest.amount, billing.amount) AS amount,
       if(edits > 0, latest.payment_status, billing.payment_status) AS payment_status,
       if(edits > 0, latest.payment_method, billing.payment_method) AS payment_method,
       billing_date, coalesce(edits, 0) AS updates_applied
FROM billing LEFT JOIN edited USING (bill_id)
