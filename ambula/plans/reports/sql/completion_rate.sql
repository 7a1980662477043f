SELECT ((count(*) FILTER (lower(status) = 'completed') * 2000 + count(*))
        // nullif(2 * count(*), 0) * 0.1)::DECIMAL(4, 1)
           AS completion_rate
FROM appointment
