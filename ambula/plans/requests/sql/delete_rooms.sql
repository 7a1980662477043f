WITH request AS (SELECT DISTINCT seq, room_id FROM inbox WHERE action = 'delete_room'),
acting AS (SELECT *, if(seq = min(seq) OVER (PARTITION BY room_id), room_id, NULL) AS removed_id FROM request)
SELECT seq, room_id,
       (SELECT count(*) FROM appointment_room AS item WHERE item.room_id = removed_id) AS room_links_deleted,
       (SELECT count(*) FROM care_room AS item WHERE item.room_id = removed_id) AS rooms_deleted
FROM acting
