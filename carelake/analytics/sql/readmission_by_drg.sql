WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
)
SELECT
    drg_code,
    drg_description,
    count(*) AS total_admissions,
    count(*) FILTER (readmission_within_30d) AS readmissions,
    100.0 * sum(readmission_within_30d::INT) / count(readmission_within_30d) AS readmission_rate_pct,
    avg(los) AS avg_los,
    avg(actual_cost) AS avg_cost
FROM stays
WHERE discharge_status NOT IN ('Still Admitted', 'Expired', 'Dead', 'Deceased')
GROUP BY ALL
HAVING total_admissions >= 100
ORDER BY readmission_rate_pct DESC, drg_code, drg_description
LIMIT 20
