SELECT
    year(TRY_CAST(diagnosis_date AS DATE)) AS diagnosis_year,
    disease_category,
    disease_name,
    count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT diagnosis_id) AS total_diagnoses,
    100.0 * unique_patients / (SELECT nullif(count(*), 0) FROM patients) AS prevalence_rate_pct
FROM diagnoses
WHERE diagnosis_type = 'Primary' AND diagnosis_year BETWEEN 2019 AND 2024
GROUP BY diagnosis_year, disease_category, disease_name
