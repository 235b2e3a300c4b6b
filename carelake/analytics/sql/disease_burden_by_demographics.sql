SELECT
    ethnicity,
    gender,
    CASE
        WHEN age >= 65 THEN '65+' WHEN age >= 50 THEN '50-64' WHEN age >= 35 THEN '35-49' WHEN age < 35 THEN 'Under 35'
    END AS age_group,
    disease_name,
    count(DISTINCT patient_id) AS affected_patients,
    avg(list_position(['Mild', 'Moderate', 'Severe', 'Critical'], severity)) AS avg_severity_score
FROM (SELECT DISTINCT * FROM diagnoses WHERE chronic_flag)
JOIN (SELECT *, 2024 - year(TRY_CAST(dob AS DATE)) AS age FROM patients) USING (patient_id)
GROUP BY ALL
HAVING affected_patients >= 10
ORDER BY affected_patients DESC, ethnicity, gender, age_group, disease_name
LIMIT 50
