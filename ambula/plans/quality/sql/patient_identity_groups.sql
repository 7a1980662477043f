WITH RECURSIVE person AS (
    SELECT patient_id, trim(lower(strip_accents(full_name)), ' ') AS name,
           nullif(lower(email), '') AS email, nullif(phone, '') AS phone
    FROM patient
),
link AS (
    SELECT one.patient_id, other.patient_id AS other_id
    FROM person AS one JOIN person AS other USING (name)
    WHERE one.patient_id <> other.patient_id AND (one.email = other.email OR one.phone = other.phone)
),
reach AS (
    FROM link
    UNION
    SELECT reach.patient_id, link.other_id FROM reach JOIN link ON link.patient_id = reach.other_id
)
SELECT patient_id, min(other_id) AS group_id, count(*) AS group_size FROM reach GROUP BY patient_id
