WITH records AS (
    SELECT count(*) AS booked, count(*) FILTER (appointment_status = 'No-Show') AS missed,
        100.0 * missed / booked AS rate
    FROM appointments
    GROUP BY patient_id
    HAVING booked >= 3
)
SELECT
    CASE
        WHEN rate = 0 THEN 'Never No-Show' WHEN rate < 20 THEN 'Low Risk (<20%)'
        WHEN rate < 50 THEN 'Medium Risk (20-50%)' WHEN rate < 75 THEN 'High Risk (50-75%)'
        ELSE 'Very High Risk (75%+)'
    END AS risk_segment,
    count(*) AS patient_count,
    avg(booked) AS avg_appointments,
    avg(missed) AS avg_no_shows,
    avg(rate) AS avg_no_show_rate
FROM records
GROUP BY risk_segment
