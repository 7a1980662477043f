UNPIVOT (
    SELECT (SELECT count(*) FROM insurance_plan) AS insurance_plan,
           (SELECT count(*) FROM patient) AS patient,
           (SELECT count(*) FROM doctor) AS doctor,
           (SELECT count(*) FROM appointment) AS appointment,
           (SELECT count(*) FROM billing) AS billing
) ON COLUMNS(*) INTO NAME table_name VALUE cnt
