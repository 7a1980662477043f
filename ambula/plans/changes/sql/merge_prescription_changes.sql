WITH latest AS (
    SELECT DISTINCT ON (rx_id) * FROM inbox
    WHERE action IN ('INSERT', 'UPDATE', 'DELETE') AND target = 'prescription' AND rx_id IS NOT NULL
    ORDER BY seq DESC
)
FROM prescription ANTI JOIN latest USING (rx_id)
UNION ALL
SELECT rx_id, appt_id, variant_id, new_row.dosage, new_row.route, new_row.frequency, new_row.instructions,
       new_row.quantity
FROM latest
WHERE action <> 'DELETE'
