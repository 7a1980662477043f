WITH posted AS (
    SELECT bill_id, count(DISTINCT seq) AS payments, arg_max_null(form, seq) AS latest
    FROM inbox JOIN billing USING (bill_id)
    WHERE action = 'mark_bill_paid' AND billing.amount >= 0
      AND coalesce(lower(form.payment_method) IN ('cash', 'card', 'insurance', 'check', 'online'), true)
    GROUP BY bill_id
)
SELECT bill_id, appt_id, amount,
       if(payments > 0, 'paid', billing.payment_status) AS payment_status,
       if(payments > 0, latest.payment_method, billing.payment_method) AS payment_method,
       billing_date, coalesce(payments, 0) AS payments_applied
FROM billing LEFT JOIN posted USING (bill_id)
