WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
)
SELECT
    admission_id,
    patient_id,
    if(los >= 8, 20, 0) + if(admission_type = 'Emergency', 15, 0) + if(icu_hours > 24, 20, 0)
        + if((DATE '2024-12-31' - TRY_CAST(dob AS DATE)) / 365.25 >= 65, 15, 0)
        + if(readmission_within_90d, 10, 0) AS risk_score,
    CASE
        WHEN risk_score <= 25 THEN 'Low' WHEN risk_score <= 50 THEN 'Moderate'
        WHEN risk_score <= 75 THEN 'High' ELSE 'Critical'
    END AS risk_category,
    readmission_within_30d AS readmitted
FROM stays LEFT JOIN patients USING (patient_id)
WHERE discharge_status IS DISTINCT FROM 'Still Admitted'
