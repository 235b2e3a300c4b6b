SELECT
    specialization,
    appointment_type,
    visit_type,
    count(*) AS total_appointments,
    count(*) FILTER (appointment_status = 'No-Show') AS no_shows,
    100.0 * no_shows / total_appointments AS no_show_rate_pct,
    100.0 * count(*) FILTER (appointment_status = 'Cancelled') / total_appointments AS cancellation_rate_pct
FROM appointments
GROUP BY specialization, appointment_type, visit_type
HAVING total_appointments >= 50
