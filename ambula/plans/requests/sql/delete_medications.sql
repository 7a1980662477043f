WITH request AS (SELECT DISTINCT seq, med_id FROM inbox WHERE action = 'delete_medication'),
acting AS (SELECT *, if(seq = min(seq) OVER (PARTITION BY med_id), med_id, NULL) AS removed_id FROM request)
SELECT seq, med_id,
       (SELECT count(*) FROM prescription JOIN medication_variant AS item USING (variant_id)
        WHERE item.med_id = removed_id) AS prescriptions_deleted,
       (SELECT count(*) FROM medication_variant AS item WHERE item.med_id = removed_id) AS variants_deleted,
       (SELECT count(*) FROM medication AS item WHERE item.med_id = removed_id) AS medications_deleted
FROM acting
