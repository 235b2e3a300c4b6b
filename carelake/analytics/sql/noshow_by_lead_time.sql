SELECT
    CASE
        WHEN lead_days = 0 THEN 'Same day' WHEN lead_days <= 3 THEN '1-3 days' WHEN lead_days <= 7 THEN '4-7 days'
        WHEN lead_days <= 14 THEN '8-14 days' WHEN lead_days <= 30 THEN '15-30 days' ELSE '30+ days'
    END AS lead_time_bucket,
    count(*) AS total_appointments,
    count(*) FILTER (appointment_status = 'No-Show') AS no_shows,
    100.0 * no_shows / total_appointments AS no_show_rate_pct
FROM (SELECT *, appointment_date - created_at::DATE AS lead_days FROM appointments)
GROUP BY lead_time_bucket
