WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
),
finished AS (
    SELECT stays.*, (DATE '2024-12-31' - TRY_CAST(dob AS DATE)) / 365.25 AS age,
        CASE
            WHEN age <= 0 THEN NULL WHEN age <= 35 THEN '<35' WHEN age <= 50 THEN '35-50'
            WHEN age <= 65 THEN '50-65' WHEN age <= 80 THEN '65-80' WHEN age <= 120 THEN '80+'
        END AS age_group
    FROM stays LEFT JOIN patients USING (patient_id)
    WHERE discharge_status IS DISTINCT FROM 'Still Admitted'
)
SELECT
    factor,
    level,
    count(*) AS total_admissions,
    count(*) FILTER (readmission_within_30d) AS readmissions,
    100.0 * sum(readmission_within_30d::INT) / count(readmission_within_30d) AS readmission_rate_pct,
    avg(coalesce(los, 0)) AS avg_los,
    avg(actual_cost) AS avg_cost,
    nullif(corr(coalesce(los, 0), readmission_within_30d::INT), 'NaN'::DOUBLE) AS los_correlation
FROM (
    SELECT *,
        unnest(['overall', 'drg_code', 'age_group', 'admission_type']) AS factor,
        unnest([NULL, drg_code, age_group, admission_type]) AS level
    FROM finished
)
GROUP BY factor, level
HAVING factor <> 'drg_code' OR total_admissions >= 20
