SELECT doctor_id, one.appt_id, one.starts_at, one.ends_at, count(*) AS overlap_count
FROM appointment AS one JOIN appointment AS other USING (doctor_id) JOIN doctor USING (doctor_id)
WHERE one.appt_id <> other.appt_id AND one.starts_at < other.ends_at AND other.starts_at < one.ends_at
GROUP BY ALL
