WITH change AS (
    SELECT DISTINCT * FROM inbox
    WHERE action IN ('INSERT', 'UPDATE', 'DELETE') AND target IN ('appointment', 'billing', 'prescription')
)
SELECT row_number() OVER (ORDER BY seq) AS log_id, target AS entity_name,
       CASE target WHEN 'appointment' THEN appt_id WHEN 'billing' THEN bill_id ELSE rx_id END AS entity_id,
       action, sent_at AS performed_at,
       CASE target || ' ' || action
           WHEN 'appointment INSERT' THEN 'patient=' || patient_id || ',doctor=' || doctor_id
           WHEN 'appointment UPDATE' THEN 'status:' || old_row.status || '->' || new_row.status
           WHEN 'appointment DELETE' THEN 'deleted appointment for patient=' || patient_id
           WHEN 'billing INSERT' THEN 'amount=' || new_row.amount || ',status=' || new_row.payment_status
           WHEN 'billing UPDATE' THEN 'status:' || old_row.payment_status || '->' || new_row.payment_status
           WHEN 'billing DELETE' THEN 'deleted billing for appt=' || appt_id
           WHEN 'prescription INSERT' THEN 'variant=' || variant_id || ',quantity=' || new_row.quantity
           WHEN 'prescription UPDATE' THEN 'quantity:' || old_row.quantity || '->' || new_row.quantity
           WHEN 'prescription DELETE' THEN 'deleted prescription for appt=' || appt_id
       END AS details
FROM change
