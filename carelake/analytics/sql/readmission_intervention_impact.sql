WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
)
SELECT
    count(*) AS targeted_stays,
    count(*) FILTER (readmission_within_30d) AS current_readmissions,
    current_readmissions // 5 AS prevented_readmissions,
    500 * targeted_stays AS program_cost,
    15000 * prevented_readmissions AS total_savings,
    total_savings - program_cost AS net_savings,
    if(targeted_stays = 0, 0, 100.0 * net_savings / program_cost) AS roi_pct
FROM stays LEFT JOIN patients USING (patient_id)
WHERE discharge_status IS DISTINCT FROM 'Still Admitted'
    AND if(los >= 8, 20, 0) + if(admission_type = 'Emergency', 15, 0) + if(icu_hours > 24, 20, 0)
        + if((DATE '2024-12-31' - TRY_CAST(dob AS DATE)) / 365.25 >= 65, 15, 0)
        + if(readmission_within_90d, 10, 0) > 50
