WITH request AS (
    SELECT DISTINCT seq, form.med_name, form.form_type, form.strength, form.notes
    FROM inbox
    WHERE action = 'add_medication'
),
judged AS (
    SELECT seq, lower(strip_accents(form_type)) AS form_key,
           CASE WHEN med_name IS NULL OR form_type IS NULL OR strength IS NULL OR length(med_name) > 150
                  OR length(form_type) > 50 OR length(strength) > 50 OR length(notes) > 255 THEN 'column'
                WHEN strength = '' THEN 'check'
           END AS error
    FROM request
),
known AS (SELECT lower(strip_accents(form_name)) AS form_key, min(form_id) AS id FROM medication_variant GROUP BY ALL),
created AS (
    SELECT form_key, min(seq) AS creator,
           (SELECT coalesce(max(form_id), 0) FROM medication_variant) + row_number() OVER (ORDER BY min(seq)) AS id
    FROM judged ANTI JOIN known USING (form_key)
    WHERE error IS NULL
    GROUP BY form_key
),
accepted AS (
    SELECT seq, row_number() OVER (ORDER BY seq) AS position, coalesce(known.id, created.id) AS form_id, creator
    FROM judged LEFT JOIN known USING (form_key) LEFT JOIN created USING (form_key)
    WHERE error IS NULL
)
SELECT seq, (SELECT coalesce(max(med_id), 0) FROM medication) + position AS med_id,
       (SELECT coalesce(max(variant_id), 0) FROM medication_variant) + position AS variant_id,
       form_id, coalesce(seq = creator, false) AS new_form, error
FROM judged LEFT JOIN accepted USING (seq)
