WITH line AS (
    SELECT DISTINCT seq, try_cast(record AS JSON) AS object FROM inbox WHERE action = 'load' AND target = 'patient'
),
listed AS (
    SELECT seq, try_cast(regexp_extract(object ->> 'patient_id', '^-?[0-9]+$') AS BIGINT) AS patient_id,
           object ->> 'full_name' AS name
    FROM line
)
SELECT patient_id, arg_min(name, seq) AS full_name, count(*) AS cnt
FROM listed
WHERE patient_id IS NOT NULL AND name IS NOT NULL
GROUP BY patient_id, lower(strip_accents(name))
HAVING count(*) > 1
