WITH today AS (FROM appointment WHERE starts_at::DATE = DATE '2025-06-16'),
figures AS (
    SELECT (SELECT count(*) FROM patient) AS total_patients,
           count(*) AS total_appointments,
           (SELECT count(*) FROM today) AS today_appointments,
           count(*) FILTER (lower(status) = 'scheduled') AS scheduled_count,
           count(*) FILTER (lower(status) = 'completed') AS completed_count,
           (SELECT count(*) FROM care_room ANTI JOIN (FROM appointment_room JOIN today USING (appt_id)) USING (room_id))
               AS available_rooms,
           (SELECT count(*) FROM medication) AS total_medications,
           (SELECT count(*) FROM doctor) AS total_doctors,
           (SELECT count(*) FROM care_room) AS total_rooms,
           (SELECT count(*) FILTER (lower(payment_status) = 'unpaid') FROM billing) AS unpaid_bills
    FROM appointment
)
SELECT *, ((completed_count * 2000 + total_appointments) // nullif(2 * total_appointments, 0) * 0.1)::DECIMAL(4, 1)
              AS completion_rate
FROM figures
