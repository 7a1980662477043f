WITH latest AS (
    SELECT DISTINCT ON (appt_id) * FROM inbox
    WHERE action IN ('INSERT', 'UPDATE', 'DELETE') AND target = 'appointment' AND appt_id IS NOT NULL
    ORDER BY seq DESC
)
FROM appointment ANTI JOIN latest USING (appt_id)
UNION ALL
SELECT appt_id, patient_id, doctor_id, new_row.starts_at, new_row.ends_at, new_row.status, new_row.reason
FROM latest
WHERE action <> 'DELETE'
