SELECT med_id, med_name, count(*) AS prescriptions_count
FROM prescription JOIN medication_variant USING (variant_id) JOIN medication USING (med_id)
GROUP BY ALL
HAVING count(*) > 2
