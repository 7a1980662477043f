SELECT med_id, med_name, variant_id, strength,
       (SELECT count(*) FROM prescription
        WHERE prescription.variant_id = medication_variant.variant_id) AS prescriptions_count
FROM medication LEFT JOIN medication_variant USING (med_id)
QUALIFY row_number() OVER (PARTITION BY med_id ORDER BY variant_id) = 1
