WITH stay AS (FROM appointment_room JOIN appointment USING (appt_id) WHERE starts_at < ends_at)
SELECT room_id, one.appt_id, one.starts_at, one.ends_at, count(*) AS clash_count
FROM stay AS one JOIN stay AS other USING (room_id)
WHERE one.appt_id <> other.appt_id AND one.starts_at < other.ends_at AND other.starts_at < one.ends_at
GROUP BY ALL
