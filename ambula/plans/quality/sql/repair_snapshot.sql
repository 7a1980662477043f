WITH plans AS (
    SELECT plan_id, CASE
        WHEN length(provider_name) > 150 OR length(plan_name) > 150 OR length(coverage_details) > 255 THEN 'column'
        WHEN provider_name = '' THEN 'check' END AS error
    FROM insurance_plan
),
rooms AS (
    SELECT room_id, if(length(room_name) > 50 OR length(room_type) > 100 OR length(notes) > 255, 'column', NULL) AS error
    FROM care_room
),
medications AS (
    SELECT med_id, if(length(med_name) > 150 OR length(notes) > 255, 'column', NULL) AS error FROM medication
),
doctors AS (
    SELECT doctor_id, CASE
        WHEN length(full_name) > 150 OR length(email) > 255 OR length(phone) > 30 THEN 'column'
        WHEN email NOT LIKE '%@%.%' THEN 'check' END AS error
    FROM doctor
),
patients AS (
    SELECT patient_id, CASE
        WHEN length(full_name) > 150 OR length(email) > 255 OR length(phone) > 30 OR length(address) > 255 THEN 'column'
        WHEN email NOT LIKE '%@%.%' THEN 'check'
        WHEN plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans WHERE error IS NULL) THEN 'foreign_key'
        END AS error
    FROM patient
),
single_variants AS (
    SELECT variant_id, med_id, form_id, lower(strip_accents(strength)) AS folded, CASE
        WHEN length(strength) > 50 THEN 'column'
        WHEN strength = '' THEN 'check'
        WHEN med_id NOT IN (SELECT med_id FROM medications WHERE error IS NULL) THEN 'foreign_key' END AS own_error
    FROM medication_variant
),
variants AS (
    SELECT variant_id, coalesce(own_error, if(
        row_number() OVER (PARTITION BY med_id, form_id, folded, own_error ORDER BY variant_id) > 1, 'duplicate', NULL
    )) AS error
    FROM single_variants
),
visits AS (
    SELECT appt_id, CASE
        WHEN length(status) > 20 OR length(reason) > 255 THEN 'column'
        WHEN lower(status) NOT IN ('scheduled', 'completed', 'cancelled') OR ends_at < starts_at THEN 'check'
        WHEN patient_id NOT IN (SELECT patient_id FROM patients WHERE error IS NULL)
          OR doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE error IS NULL) THEN 'foreign_key' END AS error
    FROM appointment
),
kept_visits AS (SELECT appt_id FROM visits WHERE error IS NULL),
judged(table_name, row_key, error) AS (
    SELECT 'insurance_plan', plan_id::VARCHAR, error FROM plans
    UNION ALL SELECT 'care_room', * FROM rooms
    UNION ALL SELECT 'medication', * FROM medications
    UNION ALL SELECT 'doctor', * FROM doctors
    UNION ALL SELECT 'patient', * FROM patients
    UNION ALL SELECT 'medication_variant', * FROM variants
    UNION ALL SELECT 'appointment', * FROM visits
    UNION ALL
    SELECT 'appointment_room', appt_id || ',' || room_id, CASE
        WHEN appt_id NOT IN (FROM kept_visits) OR room_id NOT IN (SELECT room_id FROM rooms WHERE error IS NULL)
            THEN 'foreign_key'
        WHEN row_number() OVER (PARTITION BY appt_id, room_id) > 1 THEN 'duplicate' END
    FROM appointment_room
    UNION ALL
    SELECT 'prescription', rx_id, CASE
        WHEN length(dosage) > 100 OR length(route) > 50 OR length(frequency) > 100 OR length(instructions) > 255
            THEN 'column'
        WHEN quantity < 0
          OR lower(route) NOT IN ('oral', 'intravenous', 'intramuscular', 'topical', 'inhalation', 'subcutaneous')
            THEN 'check'
        WHEN appt_id NOT IN (FROM kept_visits) OR variant_id NOT IN (SELECT variant_id FROM variants WHERE error IS NULL)
            THEN 'foreign_key' END
    FROM prescription
    UNION ALL
    SELECT 'billing', bill_id, CASE
        WHEN length(payment_status) > 20 OR length(payment_method) > 50 THEN 'column'
        WHEN amount < 0 OR lower(payment_status) NOT IN ('paid', 'unpaid')
          OR lower(payment_method) NOT IN ('cash', 'card', 'insurance', 'check', 'online') THEN 'check'
        WHEN appt_id NOT IN (FROM kept_visits) THEN 'foreign_key' END
    FROM billing
    UNION ALL
    SELECT 'lab_test', test_id, CASE
        WHEN length(test_name) > 150 OR length(status) > 30 THEN 'column'
        WHEN lower(status) NOT IN ('pending', 'completed') THEN 'check'
        WHEN appt_id NOT IN (FROM kept_visits) THEN 'foreign_key' END
    FROM lab_test
)
SELECT * FROM judged WHERE error IS NOT NULL
