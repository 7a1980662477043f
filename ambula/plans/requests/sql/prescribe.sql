WITH request AS (
    SELECT DISTINCT seq, appt_id, form.dosage, form.route, form.frequency, form.quantity,
           coalesce(form.instructions, '') AS instructions,
           (SELECT min(variant_id) FROM medication_variant AS variant WHERE variant.med_id = inbox.med_id) AS variant_id
    FROM inbox
    WHERE action = 'prescribe'
),
judged AS (
    SELECT *,
           CASE WHEN variant_id IS NULL THEN 'no_variant'
                WHEN appt_id IS NULL OR length(dosage) > 100 OR length(frequency) > 100 OR length(route) > 50
                  OR length(instructions) > 255 THEN 'column'
                WHEN quantity < 0 OR lower(route) NOT IN
                     ('oral', 'intravenous', 'intramuscular', 'topical', 'inhalation', 'subcutaneous') THEN 'check'
                WHEN appt_id NOT IN (SELECT appt_id FROM appointment) THEN 'foreign_key'
           END AS error
    FROM request
)
SELECT seq,
       if(error IS NULL, (SELECT coalesce(max(rx_id), 1000) FROM prescription)
                         + row_number() OVER (PARTITION BY error ORDER BY seq), NULL) AS rx_id,
       appt_id, variant_id, route, quantity, instructions, error
FROM judged
