WITH request AS (
    SELECT DISTINCT seq, form.full_name, form.email, form.phone FROM inbox WHERE action = 'add_patient'
),
judged AS (
    SELECT *,
           CASE WHEN full_name IS NULL OR length(full_name) > 150 OR length(email) > 255 OR length(phone) > 30
                THEN 'column'
                WHEN NOT regexp_matches(email, '(?s)@.*[.]') THEN 'check'
           END AS error
    FROM request
)
SELECT seq,
       if(error IS NULL, (SELECT coalesce(max(patient_id), 0) FROM patient)
                         + row_number() OVER (PARTITION BY error ORDER BY seq), NULL) AS patient_id,
       full_name, email, phone, error
FROM judged
