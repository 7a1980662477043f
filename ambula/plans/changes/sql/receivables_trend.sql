WITH state AS (
    SELECT bill_id, NULL AS seq, NULL AS day, amount, lower(payment_status) = 'unpaid' AS is_unpaid FROM billing
    UNION
    SELECT bill_id, seq, sent_at::DATE, new_row.amount, action <> 'DELETE' AND lower(new_row.payment_status) = 'unpaid'
    FROM inbox
    WHERE action IN ('INSERT', 'UPDATE', 'DELETE') AND target = 'billing' AND bill_id IS NOT NULL
),
at_close AS (
    SELECT closing.day, amount, is_unpaid
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM state) AS closing
    JOIN state ON coalesce(state.day <= closing.day, true)
    QUALIFY row_number() OVER (PARTITION BY closing.day, bill_id ORDER BY seq DESC NULLS LAST) = 1
)
SELECT day, count(*) FILTER (is_unpaid) AS unpaid_count,
       coalesce(sum(amount) FILTER (is_unpaid), 0)::DECIMAL(20, 2) AS total_due
FROM at_close
GROUP BY day
ORDER BY day
