WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
)
SELECT 'admissions' AS table_name, admission_id AS row_id, 'length_of_stay' AS column_name, los AS derived_value
FROM stays
UNION ALL
SELECT DISTINCT 'emergency_visits', visit_id, 'total_ed_minutes',
    trunc(epoch(discharge_datetime - arrival_datetime) / 60)
FROM emergency_visits
UNION ALL
SELECT 'bed_utilization', bed_id, 'cleaning_minutes', trunc(epoch(cleaning_end - cleaning_start) / 60)
FROM bed_utilization
UNION ALL
SELECT 'bed_utilization', bed_id, 'hours_occupied', epoch(occupancy_end - occupancy_start) / 3600
FROM bed_utilization
UNION ALL
SELECT 'billing', invoice_id, 'days_outstanding',
    if(payment_status IN ('Paid', 'Written Off'), NULL, DATE '2024-12-31' - billing_date)
FROM billing
UNION ALL
SELECT 'insurance_claims', claim_id, 'processing_days',
    if(claim_status IN ('Approved', 'Denied', 'Paid', 'Partially Approved'), DATE '2024-12-31' - submission_date, NULL)
FROM insurance_claims
