WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
),
numbers(measure, amount) AS (
    SELECT 'age', DATE '2024-12-31' - TRY_CAST(dob AS DATE) FROM patients WHERE TRY_CAST(dob AS DATE) IS NOT NULL
    UNION ALL SELECT 'length_of_stay', least(greatest(los, 0), 30)::BIGINT FROM stays WHERE los IS NOT NULL
),
buckets(measure, bucket) AS (
    SELECT measure, least(30 * (amount - low) // greatest(high - low, 1), 29)::VARCHAR
    FROM numbers JOIN (SELECT measure, min(amount) AS low, max(amount) AS high FROM numbers GROUP BY ALL)
        USING (measure)
    UNION ALL SELECT 'gender', gender FROM patients
    UNION ALL SELECT 'insurance_plan_type', insurance_plan_type FROM patients
    UNION ALL SELECT 'admission_type', admission_type FROM admissions
)
SELECT measure, bucket, count(*) AS row_count,
    100.0 * row_count / sum(row_count) OVER (PARTITION BY measure) AS share_pct
FROM buckets
WHERE bucket IS NOT NULL
GROUP BY measure, bucket
