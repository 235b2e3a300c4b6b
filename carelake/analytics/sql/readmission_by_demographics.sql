SELECT
    CASE
        WHEN age >= 80 THEN '80+' WHEN age >= 65 THEN '65-79' WHEN age >= 50 THEN '50-64'
        WHEN age >= 35 THEN '35-49' WHEN age >= 18 THEN '18-34' WHEN age < 18 THEN '0-17'
    END AS age_band,
    gender,
    insurance_plan_type,
    count(*) AS total_admissions,
    count(*) FILTER (readmission_within_30d) AS readmissions,
    100.0 * sum(readmission_within_30d::INT) / count(readmission_within_30d) AS readmission_rate_pct
FROM admissions
JOIN (SELECT *, 2024 - year(TRY_CAST(dob AS DATE)) AS age FROM patients) USING (patient_id)
GROUP BY ALL
