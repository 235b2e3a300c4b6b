SELECT
    disease_name,
    disease_category,
    date_trunc('week', TRY_CAST(diagnosis_date AS DATE))::DATE AS week_start,
    count(*) AS new_cases,
    new_cases - lag(new_cases) OVER (PARTITION BY disease_name, disease_category ORDER BY week_start) AS wow_change,
    100.0 * count(*) FILTER (severity = 'Critical') / new_cases AS critical_rate_pct
FROM (SELECT DISTINCT * FROM diagnoses)
WHERE week_start IS NOT NULL
GROUP BY disease_name, disease_category, week_start
