WITH lasting AS (FROM appointment WHERE starts_at < ends_at),
marked AS (
    SELECT *,
           coalesce(starts_at >= max(ends_at) OVER (
               PARTITION BY doctor_id ORDER BY starts_at, appt_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens_group,
           (SELECT count(*) FROM lasting AS other
            WHERE other.doctor_id = one.doctor_id AND other.starts_at <= one.starts_at
              AND one.starts_at < other.ends_at) AS running
    FROM lasting AS one
),
grouped AS (
    SELECT *, sum(opens_group::INT) OVER (PARTITION BY doctor_id ORDER BY starts_at, appt_id) AS number FROM marked
)
SELECT min(appt_id) AS group_id, doctor_id, count(*) AS appointments_count, min(starts_at) AS starts_at,
       max(ends_at) AS ends_at, max(running) AS peak_concurrent
FROM grouped
GROUP BY doctor_id, number
HAVING count(*) > 1
