SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total,
       coalesce(sum(amount) FILTER (lower(payment_status) = 'paid'), 0)::DECIMAL(20, 2) AS paid,
       coalesce(sum(amount) FILTER (lower(payment_status) = 'unpaid'), 0)::DECIMAL(20, 2) AS unpaid
FROM billing
