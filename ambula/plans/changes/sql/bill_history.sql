WITH event AS (
    SELECT DISTINCT seq, sent_at, action, bill_id, new_row.amount, new_row.payment_status, new_row.payment_method
    FROM inbox
    WHERE action IN ('INSERT', 'UPDATE', 'DELETE') AND target = 'billing' AND bill_id IS NOT NULL
    UNION ALL
    SELECT NULL, NULL, 'stored', bill_id, amount, payment_status, payment_method FROM billing
),
closed AS (SELECT *, lead(sent_at) OVER (PARTITION BY bill_id ORDER BY seq NULLS FIRST) AS valid_to FROM event)
SELECT bill_id, (row_number() OVER (PARTITION BY bill_id ORDER BY seq NULLS FIRST))::INT AS version,
       amount, payment_status, payment_method, sent_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM closed
WHERE action <> 'DELETE'
