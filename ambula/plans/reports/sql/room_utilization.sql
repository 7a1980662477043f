-- The mean is rounded in integer arithmetic, because avg would give a double.
WITH used AS (
    SELECT room_id, room_name, count(appt_id) AS appointments_count,
           sum(date_sub('minute', starts_at, ends_at)) AS minutes, nullif(count(ends_at), 0) AS visits
    FROM care_room LEFT JOIN appointment_room USING (room_id) LEFT JOIN appointment USING (appt_id)
    GROUP BY ALL
)
SELECT room_id, room_name, appointments_count,
       ((sign(minutes) * ((abs(minutes) * 20000 + visits) // (2 * visits)))::BIGINT * 0.0001)::DECIMAL(14, 4)
           AS avg_duration_min
FROM used
ORDER BY appointments_count DESC, room_id
