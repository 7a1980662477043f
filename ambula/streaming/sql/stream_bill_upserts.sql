WITH latest AS (
    SELECT DISTINCT ON (bill_id) * FROM inbox
    WHERE action IN ('INSERT', 'UPDATE', 'DELETE') AND target = 'billing' AND bill_id IS NOT NULL
    ORDER BY seq DESC
)
FROM billing ANTI JOIN latest USING (bill_id)
UNION ALL
SELECT bill_id, appt_id, new_row.amount, new_row.payment_status, new_row.payment_method, new_row.billing_date
FROM latest
WHERE action <> 'DELETE'
