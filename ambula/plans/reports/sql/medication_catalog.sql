SELECT med_id, variant_id, med_name, form_name, strength, notes,
       coalesce(variant_id = min(variant_id) OVER (PARTITION BY med_id), false) AS is_default
FROM medication LEFT JOIN medication_variant USING (med_id)
ORDER BY lower(strip_accents(med_name)), med_id, variant_id
