SELECT plan_id, provider_name,
       (SELECT count(*) FROM patient WHERE patient.plan_id = insurance_plan.plan_id) AS patients_count
FROM insurance_plan
