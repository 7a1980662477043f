WITH change AS (
    SELECT DISTINCT seq, target, action,
           CASE target WHEN 'appointment' THEN appt_id WHEN 'billing' THEN bill_id ELSE rx_id END AS entity_id,
           CASE target WHEN 'appointment' THEN old_row.status WHEN 'billing' THEN old_row.payment_status
                       ELSE old_row.quantity::TEXT END AS old_value,
           CASE target WHEN 'appointment' THEN new_row.status WHEN 'billing' THEN new_row.payment_status
                       ELSE new_row.quantity::TEXT END AS new_value
    FROM inbox
    WHERE action IN ('INSERT', 'UPDATE', 'DELETE') AND target IN ('appointment', 'billing', 'prescription')
),
event AS (
    FROM change WHERE entity_id IS NOT NULL
    UNION ALL SELECT NULL, 'appointment', 'stored', appt_id, NULL, status FROM appointment
    UNION ALL SELECT NULL, 'billing', 'stored', bill_id, NULL, payment_status FROM billing
    UNION ALL SELECT NULL, 'prescription', 'stored', rx_id, NULL, quantity::TEXT FROM prescription
),
chained AS (
    SELECT *, coalesce(lag(action) OVER life <> 'DELETE', false) AS was_present, lag(new_value) OVER life AS had_value
    FROM event
    WINDOW life AS (PARTITION BY target, entity_id ORDER BY seq NULLS FIRST)
)
SELECT seq, target, entity_id,
       CASE WHEN action = 'INSERT' AND was_present THEN 'insert_of_present'
            WHEN action <> 'INSERT' AND NOT was_present THEN 'change_of_absent'
            WHEN action <> 'INSERT' AND had_value IS DISTINCT FROM old_value THEN 'stale_value'
       END AS problem
FROM chained
WHERE seq IS NOT NULL AND problem IS NOT NULL
