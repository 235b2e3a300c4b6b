SELECT
    disease_name,
    month(diagnosed_on) AS month_number,
    monthname(diagnosed_on) AS month_name,
    count(DISTINCT diagnosis_id) AS diagnoses_count,
    100.0 * diagnoses_count / sum(diagnoses_count) OVER (PARTITION BY disease_name) AS pct_of_annual
FROM (SELECT *, TRY_CAST(diagnosis_date AS DATE) AS diagnosed_on FROM diagnoses)
WHERE year(diagnosed_on) = 2024 AND disease_name IN (
    'Pneumonia', 'COVID-19', 'Severe Persistent Asthma', 'COPD with Exacerbation', 'Major Depressive Disorder'
)
GROUP BY disease_name, month_number, month_name
