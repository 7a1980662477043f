WITH change AS (
    SELECT DISTINCT *, date_trunc('hour', sent_at) AS hour_start,
           target = 'appointment' AND action = 'UPDATE'
               AND lower(old_row.status) IS DISTINCT FROM lower(new_row.status) AS moves_on,
           target = 'billing' AND action <> 'DELETE' AS adds,
           target = 'billing' AND action <> 'INSERT' AS takes
    FROM inbox
    WHERE action IN ('INSERT', 'UPDATE', 'DELETE') AND target IN ('appointment', 'billing')
)
SELECT hour_start,
       count(*) FILTER (target = 'appointment' AND action = 'INSERT') AS booked,
       count(*) FILTER (moves_on AND lower(new_row.status) = 'completed') AS completed,
       count(*) FILTER (moves_on AND lower(new_row.status) = 'cancelled') AS cancelled,
       (coalesce(sum(new_row.amount) FILTER (adds), 0)
        - coalesce(sum(old_row.amount) FILTER (takes), 0))::DECIMAL(20, 2) AS billed_change,
       (coalesce(sum(new_row.amount) FILTER (adds AND lower(new_row.payment_status) = 'paid'), 0)
        - coalesce(sum(old_row.amount) FILTER (takes AND lower(old_row.payment_status) = 'paid'), 0))::DECIMAL(20, 2)
           AS paid_change
FROM change
GROUP BY hour_start
