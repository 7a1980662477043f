WITH request AS (
    SELECT DISTINCT seq, sent_at, doctor_id, form.starts_at AS wanted_from, form.ends_at AS wanted_to
    FROM inbox
    WHERE action = 'schedule_appointment'
),
compared AS (
    SELECT seq, sent_at, wanted_from, wanted_to,
           bool_or(starts_at < wanted_to AND wanted_from < ends_at) AS clashes,
           bool_or(appt_id IS NOT NULL AND (ends_at IS NULL OR wanted_to IS NULL)) AS meets_open_end
    FROM request LEFT JOIN appointment USING (doctor_id)
    GROUP BY ALL
)
SELECT seq,
       CASE WHEN wanted_from IS NULL OR wanted_to IS NULL THEN 'Start time and end time are required'
            WHEN wanted_to <= wanted_from THEN 'End time must be after the start time'
            WHEN clashes THEN 'This doctor already has an appointment during the selected time range'
       END AS strict_error,
       if(clashes OR meets_open_end, 'Overlapping appointment for this doctor', NULL) AS open_ended_error,
       if(wanted_from < sent_at, 'Cannot schedule appointment in the past', open_ended_error) AS no_past_error
FROM compared
