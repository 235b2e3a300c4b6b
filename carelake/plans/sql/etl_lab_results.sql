WITH timed AS (
    SELECT *, date_diff('second', collected, resulted) AS seconds
    FROM (
        SELECT *, TRY_CAST(collection_datetime AS TIMESTAMP) AS collected,
            TRY_CAST(resulted_datetime AS TIMESTAMP) AS resulted
        FROM lab_results
    )
)
SELECT
    result_id, patient_id, test_name, result_numeric,
    collected AS collection_datetime,
    resulted AS resulted_datetime,
    sign(seconds) * ((abs(seconds) + 18) // 36) / 100 AS tat_hours,
    CASE
        WHEN result_numeric < 0 THEN 'NEGATIVE_VALUE'
        WHEN result_numeric > 100000 THEN 'IMPLAUSIBLE_HIGH'
        WHEN tat_hours > 168 THEN 'DELAYED_RESULT'
        ELSE 'OK'
    END AS data_quality_flag
FROM timed
