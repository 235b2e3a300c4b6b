WITH times(table_name, moment) AS (
    SELECT 'admissions', TRY_CAST(admit_date AS TIMESTAMP) FROM admissions
    UNION ALL SELECT 'diagnoses', TRY_CAST(diagnosis_date AS TIMESTAMP) FROM diagnoses
    UNION ALL SELECT 'lab_results', TRY_CAST(collection_datetime AS TIMESTAMP) FROM lab_results
    UNION ALL SELECT 'clinical_notes', note_datetime FROM clinical_notes
    UNION ALL SELECT 'billing', service_date FROM billing
)
SELECT
    table_name,
    count(times.table_name) AS total_rows,
    count(*) FILTER (moment < '2018-01-02') AS expired_rows,
    total_rows - count(moment) AS undated_rows,
    (min(moment) FILTER (moment >= '2018-01-02'))::DATE AS oldest_kept
FROM (SELECT unnest(['admissions', 'diagnoses', 'lab_results', 'clinical_notes', 'billing']) AS table_name)
LEFT JOIN times USING (table_name)
GROUP BY table_name
