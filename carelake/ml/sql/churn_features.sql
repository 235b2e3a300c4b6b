WITH visits AS (
    SELECT patient_id, count(*) AS booked,
        avg((appointment_status = 'No-Show')::INT) AS no_show_rate,
        avg((appointment_status = 'Cancelled')::INT) AS cancel_rate,
        avg((appointment_status = 'Completed')::INT) AS completion_rate,
        avg(wait_time_minutes) AS avg_wait_minutes, max(appointment_date) AS last_visit
    FROM appointments
    GROUP BY ALL
),
history AS (
    SELECT patient_id, count(*) AS admitted, count(*) FILTER (readmission_within_30d) AS readmitted,
        max(TRY_CAST(admit_date AS TIMESTAMP))::DATE AS last_stay
    FROM admissions
    GROUP BY ALL
)
SELECT
    patient_id,
    (DATE '2024-12-31' - TRY_CAST(dob AS DATE)) / 365.25 AS age,
    (DATE '2024-12-31' - TRY_CAST(registration_date AS DATE)) / 365.25 AS years_registered,
    coalesce(booked, 0) AS total_appointments,
    no_show_rate, cancel_rate, completion_rate, avg_wait_minutes,
    coalesce(admitted, 0) AS total_admissions,
    coalesce(readmitted, 0) AS readmit_30d,
    DATE '2024-12-31' - greatest(last_visit, last_stay) AS days_since_last_contact,
    coalesce(days_since_last_contact > 365, false) AS churned
FROM patients LEFT JOIN visits USING (patient_id) LEFT JOIN history USING (patient_id)
WHERE NOT deceased_flag
