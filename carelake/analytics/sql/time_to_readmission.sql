WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
),
gaps AS (
    SELECT floor(epoch(later.admitted - earlier.discharged) / 86400) AS gap
    FROM stays earlier
    JOIN stays later ON later.patient_id = earlier.patient_id AND later.admission_id <> earlier.admission_id
    WHERE earlier.discharge_status NOT IN ('Still Admitted', 'Expired', 'Dead', 'Deceased')
        AND later.admitted > earlier.discharged AND later.admitted <= earlier.discharged + INTERVAL 30 DAY
)
SELECT
    CASE
        WHEN gap <= 3 THEN '0-3 days' WHEN gap <= 7 THEN '4-7 days' WHEN gap <= 14 THEN '8-14 days'
        WHEN gap <= 21 THEN '15-21 days' ELSE '22-30 days'
    END AS days_bucket,
    count(*) AS readmissions,
    100.0 * count(*) / (SELECT count(*) FROM gaps) AS pct_of_total
FROM gaps
GROUP BY days_bucket
