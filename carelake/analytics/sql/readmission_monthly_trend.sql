SELECT
    date_trunc('month', TRY_CAST(admit_date AS TIMESTAMP))::DATE AS admission_month,
    count(*) AS total_admissions,
    count(*) FILTER (readmission_within_30d) AS readmissions,
    100.0 * sum(readmission_within_30d::INT) / count(readmission_within_30d) AS readmission_rate_pct,
    readmission_rate_pct - lag(readmission_rate_pct) OVER (ORDER BY admission_month) AS month_over_month_change
FROM admissions
WHERE TRY_CAST(admit_date AS TIMESTAMP) >= '2022-12-31'
GROUP BY admission_month
