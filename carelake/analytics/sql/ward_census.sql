WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
)
SELECT
    ward,
    count(*) AS total_admissions,
    count(*) FILTER (readmission_within_30d) AS readmissions,
    100.0 * sum(readmission_within_30d::INT) / count(readmission_within_30d) AS readmission_rate_pct,
    count(*) FILTER (discharge_status = 'Still Admitted') AS still_admitted,
    count(*) FILTER (admission_type = 'Emergency') AS emergency_admits,
    100.0 * count(*) FILTER (discharge_status IN ('Expired', 'Dead', 'Deceased')) / count(*) AS mortality_rate_pct,
    avg(los) AS avg_los
FROM stays
GROUP BY ward
