SELECT term, patient_id, full_name, email, phone
FROM (VALUES ('RÉN'), ('m_l%th'), ('o''b')) AS search (term)
JOIN patient ON lower(strip_accents(full_name)) LIKE '%' || lower(strip_accents(term)) || '%'
ORDER BY term, lower(strip_accents(full_name)), patient_id
