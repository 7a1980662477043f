SELECT strftime(billing_date, '%Y-%m') AS month, count(*) AS invoices_count,
       sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM billing
GROUP BY ALL
ORDER BY month DESC
LIMIT 12
