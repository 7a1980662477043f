SELECT strftime(billing_date, '%Y-%m') AS month, count(*) AS invoices_count,
       sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM billing
WHERE billing_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY ALL
ORDER BY month
