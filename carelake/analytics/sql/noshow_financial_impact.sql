SELECT
    year(appointment_date) AS appointment_year,
    count(*) FILTER (appointment_status = 'No-Show') AS no_show_count,
    no_show_count * avg(copay_amount) AS estimated_copay_lost,
    no_show_count * 185::DOUBLE AS estimated_revenue_impact
FROM appointments
GROUP BY appointment_year
