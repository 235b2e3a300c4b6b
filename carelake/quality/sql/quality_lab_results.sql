WITH measured AS (
    SELECT
        count(*) - count(DISTINCT result_id) AS unique__result_id,
        avg(if(result_id IS NULL, 100, 0)) AS not_null__result_id,
        avg(if(patient_id IS NULL, 100, 0)) AS not_null__patient_id,
        avg(if(test_name IS NULL, 100, 0)) AS not_null__test_name,
        avg(if(result_value IS NULL, 100, 0)) AS not_null__result_value,
        avg(if(TRY_CAST(collection_datetime AS TIMESTAMP) IS NULL, 100, 0)) AS date_format__collection_datetime,
        avg(if(abnormal_flag NOT IN ('Normal', 'H', 'L', 'HH', 'LL', 'A'), 100, 0)) AS value_set__abnormal_flag,
        avg(if(result_status NOT IN ('Final', 'Preliminary', 'Corrected', 'Cancelled'), 100, 0))
            AS value_set__result_status
    FROM lab_results
)
SELECT
    check_name,
    observed,
    CASE check_name
        WHEN 'unique__result_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__result_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__patient_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__test_name' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__result_value' THEN if(observed <= 2, 'PASS', if(observed <= 6, 'WARN', 'FAIL'))
        WHEN 'date_format__collection_datetime' THEN if(observed < 1, 'PASS', 'FAIL')
        WHEN 'value_set__abnormal_flag' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'value_set__result_status' THEN if(observed <= 1, 'PASS', 'FAIL')
    END AS status
FROM (SELECT COLUMNS(*)::DOUBLE FROM measured) UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
