WITH request AS (SELECT DISTINCT seq, appt_id AS id FROM inbox WHERE action = 'delete_appointment'),
judged AS (
    SELECT *, EXISTS (FROM appointment JOIN lab_test USING (appt_id) WHERE appt_id = id) AS refused,
           seq = min(seq) OVER (PARTITION BY id) AS is_first
    FROM request
),
acting AS (SELECT *, if(is_first AND NOT refused, id, NULL) AS removed_id FROM judged)
SELECT seq, id AS appt_id, refused,
       (SELECT count(*) FROM billing AS item WHERE item.appt_id = removed_id) AS bills_deleted,
       (SELECT count(*) FROM prescription AS item WHERE item.appt_id = removed_id) AS prescriptions_deleted,
       (SELECT count(*) FROM appointment_room AS item WHERE item.appt_id = removed_id) AS room_links_deleted,
       (SELECT count(*) FROM appointment AS item WHERE item.appt_id = removed_id) AS appointments_deleted
FROM acting
