WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
),
facts AS (
    SELECT hospital_id, readmission_within_30d, los FROM stays WHERE year(admitted) = 2024
    UNION ALL BY NAME SELECT * FROM billing WHERE year(service_date) = 2024
    UNION ALL BY NAME SELECT hospital_id, claim_status FROM insurance_claims WHERE year(submission_date) = 2024
    UNION ALL BY NAME SELECT DISTINCT * FROM emergency_visits WHERE year(arrival_datetime) = 2024
    UNION ALL BY NAME SELECT hospital_id, occupancy_status FROM bed_utilization
    UNION ALL BY NAME SELECT NULL::VARCHAR AS hospital_id
)
SELECT
    scope,
    100 * avg((occupancy_status = 'Occupied')::INT) AS occupancy_pct,
    100 * avg(readmission_within_30d::INT) AS readmission_pct,
    100 * avg(return_within_72h::INT) AS ed_return_pct,
    avg(los) AS avg_los,
    avg(door_to_doc_minutes) AS door_to_doc_minutes,
    100 * avg((claim_status IN ('Approved', 'Paid'))::INT) AS claim_approval_pct,
    100 * avg((claim_status IN ('Denied', 'Partially Approved'))::INT) AS denial_pct,
    coalesce(sum(gross_amount), 0) - coalesce(sum(insurance_adjustment), 0) AS net_revenue,
    100 * (coalesce(sum(insurance_paid), 0) + coalesce(sum(patient_paid), 0)) / greatest(net_revenue, 1)
        AS collection_pct,
    coalesce(sum(amount_due) FILTER (bad_debt_flag), 0) AS bad_debt
FROM (SELECT *, unnest([hospital_id, 'All hospitals']) AS scope FROM facts)
WHERE scope IS NOT NULL
GROUP BY scope
