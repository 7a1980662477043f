WITH request AS (
    SELECT DISTINCT seq, form.room_name, form.room_type, coalesce(form.notes, '') AS notes
    FROM inbox
    WHERE action = 'add_room'
),
judged AS (
    SELECT *,
           if(room_name IS NULL OR length(room_name) > 50 OR length(room_type) > 100 OR length(notes) > 255,
              'column', NULL) AS error
    FROM request
)
SELECT seq,
       if(error IS NULL, (SELECT coalesce(max(room_id), 0) FROM care_room)
                         + row_number() OVER (PARTITION BY error ORDER BY seq), NULL) AS room_id,
       room_name, room_type, notes, error
FROM judged
