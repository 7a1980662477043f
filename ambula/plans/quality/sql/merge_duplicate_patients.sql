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
),
member AS (
    SELECT patient.*, coalesce(lowest, patient_id) AS survivor, coalesce(visits, 0) AS visits
    FROM patient
    LEFT JOIN (SELECT patient_id, min(other_id) AS lowest FROM reach GROUP BY patient_id) USING (patient_id)
    LEFT JOIN (SELECT patient_id, count(*) AS visits FROM appointment GROUP BY patient_id) USING (patient_id)
)
SELECT survivor AS patient_id, first(full_name ORDER BY member.patient_id) AS full_name,
       first(dob ORDER BY dob IS NULL, member.patient_id) AS dob,
       first(email ORDER BY coalesce(email, '') = '', member.patient_id) AS email,
       first(phone ORDER BY coalesce(phone, '') = '', member.patient_id) AS phone,
       first(address ORDER BY coalesce(address, '') = '', member.patient_id) AS address,
       first(plan_id ORDER BY plan_id IS NULL, member.patient_id) AS plan_id,
       count(*) - 1 AS patients_removed,
       sum(if(member.patient_id = survivor, 0, visits))::BIGINT AS appointments_moved,
       sum(visits)::BIGINT AS appointments_count
FROM member
GROUP BY survivor
