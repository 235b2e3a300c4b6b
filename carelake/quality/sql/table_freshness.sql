WITH times(table_name, moment) AS (
    SELECT 'patients', TRY_CAST(registration_date AS TIMESTAMP) FROM patients
    UNION ALL SELECT 'admissions', TRY_CAST(admit_date AS TIMESTAMP) FROM admissions
    UNION ALL SELECT 'diagnoses', TRY_CAST(diagnosis_date AS TIMESTAMP) FROM diagnoses
    UNION ALL SELECT 'lab_results', TRY_CAST(collection_datetime AS TIMESTAMP) FROM lab_results
    UNION ALL SELECT 'icu_vitals', broker_time FROM icu_vitals
    UNION ALL SELECT 'billing', billing_date FROM billing
)
SELECT
    table_name,
    max(moment) FILTER (moment <= '2025-01-01') AS newest,
    epoch(TIMESTAMP '2025-01-01' - newest) / 3600 AS age_hours,
    count(times.table_name) - count(moment) AS undated_rows,
    count(*) FILTER (moment > '2025-01-01') AS future_rows,
    if(age_hours <= 24, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(['patients', 'admissions', 'diagnoses', 'lab_results', 'icu_vitals', 'billing']) AS table_name)
LEFT JOIN times USING (table_name)
GROUP BY table_name
