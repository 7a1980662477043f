SELECT med_id, med_name,
       (SELECT count(*) FROM prescription JOIN medication_variant AS variant USING (variant_id)
        WHERE variant.med_id = medication.med_id) AS prescriptions_count
FROM medication
ORDER BY prescriptions_count DESC, med_id
