WITH marked AS (
    SELECT
        TRY_CAST(admit_date AS TIMESTAMP) AS admitted,
        readmission_within_30d AS readmitted,
        discharge_status IN ('Expired', 'Dead', 'Deceased') AS died,
        admitted >= '2023-12-31' AND NOT died AND discharge_status <> 'Still Admitted' AS at_risk
    FROM admissions
)
SELECT
    date_trunc('month', admitted)::DATE AS admission_month,
    count(*) AS total_admissions,
    count(*) FILTER (died) AS deaths,
    100.0 * deaths / total_admissions AS mortality_rate_pct,
    count(*) FILTER (at_risk) AS total_discharges,
    count(*) FILTER (at_risk AND readmitted) AS readmissions,
    100 * avg(readmitted::INT) FILTER (at_risk) AS readmission_rate_pct
FROM marked
WHERE admitted IS NOT NULL
GROUP BY admission_month
