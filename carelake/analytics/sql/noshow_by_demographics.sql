SELECT
    CASE
        WHEN age >= 65 THEN '65+' WHEN age >= 50 THEN '50-64' WHEN age >= 35 THEN '35-49'
        WHEN age >= 18 THEN '18-34' WHEN age < 18 THEN 'Under 18'
    END AS age_group,
    gender,
    insurance_plan_type,
    count(*) AS total_appointments,
    count(*) FILTER (appointment_status = 'No-Show') AS no_shows,
    100.0 * no_shows / total_appointments AS no_show_rate_pct
FROM appointments
JOIN (SELECT *, 2024 - year(TRY_CAST(dob AS DATE)) AS age FROM patients) USING (patient_id)
GROUP BY age_group, gender, insurance_plan_type
HAVING total_appointments >= 20
ORDER BY no_show_rate_pct DESC, age_group, gender, insurance_plan_type
LIMIT 30
