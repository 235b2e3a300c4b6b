WITH measured AS (
    SELECT
        count(*) - count(DISTINCT patient_id) AS unique__patient_id,
        avg(if(patient_id IS NULL, 100, 0)) AS not_null__patient_id,
        avg(if(dob IS NULL, 100, 0)) AS not_null__dob,
        avg(if(gender IS NULL, 100, 0)) AS not_null__gender,
        avg(if(first_name IS NULL, 100, 0)) AS not_null__first_name,
        avg(if(last_name IS NULL, 100, 0)) AS not_null__last_name,
        avg(if(gender NOT IN ('M', 'F', 'O'), 100, 0)) AS value_set__gender,
        avg(if(blood_group NOT IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-'), 100, 0))
            AS value_set__blood_group,
        avg(if(TRY_CAST(dob AS TIMESTAMP) IS NULL, 100, 0)) AS date_format__dob,
        avg(if(TRY_CAST(registration_date AS TIMESTAMP) IS NULL, 100, 0)) AS date_format__registration_date,
        coalesce(avg(100 * (age NOT BETWEEN 0 AND 120)::INT), 0) AS range__age,
        avg(age::DOUBLE) AS stat_mean__age
    FROM (SELECT *, (DATE '2024-12-31' - TRY_CAST(dob AS DATE)) / 365.25 AS age FROM patients)
)
SELECT
    check_name,
    observed,
    CASE check_name
        WHEN 'unique__patient_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__patient_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__dob' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__gender' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__first_name' THEN if(observed <= 0.5, 'PASS', if(observed <= 1.5, 'WARN', 'FAIL'))
        WHEN 'not_null__last_name' THEN if(observed <= 0.5, 'PASS', if(observed <= 1.5, 'WARN', 'FAIL'))
        WHEN 'value_set__gender' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'value_set__blood_group' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'date_format__dob' THEN if(observed < 1, 'PASS', 'FAIL')
        WHEN 'date_format__registration_date' THEN if(observed < 1, 'PASS', 'FAIL')
        WHEN 'range__age' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'stat_mean__age' THEN if(abs(observed / 52 - 1) <= 0.2, 'PASS', 'WARN')
    END AS status
FROM (SELECT COLUMNS(*)::DOUBLE FROM measured) UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
