WITH typed AS (
    SELECT
        result_id, patient_id, test_name, result_numeric,
        TRY_CAST(collection_datetime AS TIMESTAMP) AS collection_datetime,
        TRY_CAST(resulted_datetime AS TIMESTAMP) AS resulted_datetime,
        result_status IS NOT DISTINCT FROM 'Corrected' AS corrected
    FROM lab_results SEMI JOIN patients USING (patient_id)
)
SELECT *
FROM typed
WHERE test_name IS NOT NULL AND collection_datetime IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY result_id
    ORDER BY corrected DESC, resulted_datetime DESC, result_numeric DESC, patient_id DESC, test_name DESC,
        collection_datetime DESC
)
