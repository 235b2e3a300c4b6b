WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
)
SELECT
    CASE drg_code
        WHEN '871' THEN 'Sepsis' WHEN '291' THEN 'Heart failure' WHEN '194' THEN 'Pneumonia'
        WHEN '470' THEN 'Joint replacement' WHEN '392' THEN 'GI disorders' WHEN '683' THEN 'Renal failure'
        ELSE 'Other'
    END AS condition_name,
    count(*) AS cases,
    100.0 * count(*) FILTER (discharge_status IN ('Expired', 'Dead', 'Deceased')) / cases AS critical_rate_pct,
    avg(los) AS avg_los,
    100.0 * cases / (SELECT count(*) FROM admissions) AS share_pct
FROM stays
GROUP BY condition_name
