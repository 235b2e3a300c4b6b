WITH measured AS (
    SELECT
        count(*) - count(DISTINCT diagnosis_id) AS unique__diagnosis_id,
        avg(if(diagnosis_id IS NULL, 100, 0)) AS not_null__diagnosis_id,
        avg(if(patient_id IS NULL, 100, 0)) AS not_null__patient_id,
        avg(if(icd10_code IS NULL, 100, 0)) AS not_null__icd10_code,
        avg(if(disease_name IS NULL, 100, 0)) AS not_null__disease_name,
        avg(if(TRY_CAST(diagnosis_date AS TIMESTAMP) IS NULL, 100, 0)) AS date_format__diagnosis_date,
        avg(if(severity NOT IN ('Mild', 'Moderate', 'Severe', 'Critical'), 100, 0)) AS value_set__severity,
        avg(if(diagnosis_type NOT IN ('Primary', 'Secondary', 'Comorbidity', 'Complication'), 100, 0))
            AS value_set__diagnosis_type,
        avg(if(regexp_full_match(icd10_code, '[A-Z][0-9]{2}(\.[0-9]{1,4})?'), 0, 100))
            AS pattern_icd10_format__icd10_code
    FROM diagnoses
)
SELECT
    check_name,
    observed,
    CASE check_name
        WHEN 'unique__diagnosis_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__diagnosis_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__patient_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__icd10_code' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__disease_name' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'date_format__diagnosis_date' THEN if(observed < 1, 'PASS', 'FAIL')
        WHEN 'value_set__severity' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'value_set__diagnosis_type' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'pattern_icd10_format__icd10_code' THEN if(observed <= 1, 'PASS', 'FAIL')
    END AS status
FROM (SELECT COLUMNS(*)::DOUBLE FROM measured) UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
