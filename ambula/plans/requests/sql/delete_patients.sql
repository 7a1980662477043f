WITH request AS (SELECT DISTINCT seq, patient_id FROM inbox WHERE action = 'delete_patient')
SELECT *,
       CASE WHEN NOT EXISTS (FROM patient WHERE patient.patient_id = request.patient_id) THEN 'no_op'
            WHEN patient_id IN (SELECT patient_id FROM appointment) THEN 'refused'
            WHEN seq = min(seq) OVER (PARTITION BY patient_id) THEN 'deleted'
            ELSE 'no_op'
       END AS outcome
FROM request
