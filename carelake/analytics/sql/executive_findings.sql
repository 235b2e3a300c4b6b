WITH facts AS (
    SELECT hospital_id, 'Clinical quality' AS area, 100 * readmission_within_30d::INT AS amount
    FROM admissions WHERE year(TRY_CAST(admit_date AS TIMESTAMP)) = 2024
    UNION ALL
    SELECT hospital_id, 'Revenue cycle', 100 * (claim_status IN ('Approved', 'Paid'))::INT
    FROM insurance_claims WHERE year(submission_date) = 2024
    UNION ALL
    SELECT hospital_id, 'Emergency flow', door_to_doc_minutes
    FROM (SELECT DISTINCT * FROM emergency_visits) WHERE year(arrival_datetime) = 2024
    UNION ALL
    SELECT hospital_id, 'Capacity', 100 * (occupancy_status = 'Occupied')::INT FROM bed_utilization
),
broken AS (
    SELECT hospital_id, area, if(area = 'Capacity', 'Watch', 'High') AS priority,
        sum(amount) / count(amount) AS metric_value
    FROM facts
    WHERE hospital_id IS NOT NULL
    GROUP BY hospital_id, area
    HAVING CASE area
        WHEN 'Clinical quality' THEN metric_value > 15.6
        WHEN 'Revenue cycle' THEN metric_value < 88
        WHEN 'Emergency flow' THEN metric_value > 30
        ELSE metric_value NOT BETWEEN 80 AND 90
    END
)
SELECT * FROM broken
UNION ALL
SELECT DISTINCT hospital_id, 'Network health', 'Stable', NULL
FROM facts ANTI JOIN broken USING (hospital_id)
WHERE hospital_id IS NOT NULL
