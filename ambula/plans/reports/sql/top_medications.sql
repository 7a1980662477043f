SELECT min(medication.med_name) AS med_name, count(*) AS times_prescribed
FROM prescription JOIN medication_variant USING (variant_id) JOIN medication USING (med_id)
GROUP BY lower(strip_accents(medication.med_name))
ORDER BY 2 DESC, 1
LIMIT 10
