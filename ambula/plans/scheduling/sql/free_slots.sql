WITH hours AS (
    SELECT doctor_id, greatest(day + INTERVAL 8 HOUR, TIMESTAMP '2025-06-16 12:00') AS opens,
           day + INTERVAL 18 HOUR AS closes
    FROM (SELECT doctor_id, unnest(range(TIMESTAMP '2025-06-16', TIMESTAMP '2025-06-23', INTERVAL 1 DAY)) AS day
          FROM doctor WHERE doctor_id NOT IN (SELECT doctor_id FROM appointment WHERE ends_at IS NULL))
),
booked AS (SELECT doctor_id, least(starts_at, ends_at) AS starts_at, ends_at FROM appointment),
beginning AS (
    SELECT doctor_id, opens AS since, closes FROM hours
    UNION
    SELECT doctor_id, ends_at, closes FROM hours JOIN booked USING (doctor_id) WHERE ends_at BETWEEN opens AND closes
),
stretch AS (
    SELECT beginning.doctor_id, since, least(closes, min(starts_at)) AS until
    FROM beginning LEFT JOIN booked ON booked.doctor_id = beginning.doctor_id AND ends_at > since
    GROUP BY beginning.doctor_id, since, closes
)
SELECT doctor_id, since AS starts_at, until AS ends_at, date_sub('minute', since, until) AS free_minutes
FROM stretch
WHERE free_minutes >= 15
