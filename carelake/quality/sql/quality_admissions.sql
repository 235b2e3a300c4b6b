WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
),
measured AS (
    SELECT
        count(*) - count(DISTINCT admission_id) AS unique__admission_id,
        avg(if(admission_id IS NULL, 100, 0)) AS not_null__admission_id,
        avg(if(patient_id IS NULL, 100, 0)) AS not_null__patient_id,
        avg(if(hospital_id IS NULL, 100, 0)) AS not_null__hospital_id,
        avg(if(admit_date IS NULL, 100, 0)) AS not_null__admit_date,
        avg(if(TRY_CAST(admit_date AS TIMESTAMP) IS NULL, 100, 0)) AS date_format__admit_date,
        coalesce(avg(100 * (length_of_stay NOT BETWEEN 0 AND 365)::INT), 0) AS range__length_of_stay,
        avg(if(admission_type NOT IN ('Emergency', 'Elective', 'Urgent', 'Maternity', 'Transfer'), 100, 0))
            AS value_set__admission_type,
        avg(length_of_stay::DOUBLE) AS stat_mean__length_of_stay,
        avg(readmission_within_30d::DOUBLE) AS stat_mean__readmission_within_30d
    FROM (SELECT *, los AS length_of_stay FROM stays)
)
SELECT
    check_name,
    observed,
    CASE check_name
        WHEN 'unique__admission_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__admission_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__patient_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__hospital_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__admit_date' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'date_format__admit_date' THEN if(observed < 1, 'PASS', 'FAIL')
        WHEN 'range__length_of_stay' THEN if(observed <= 0.1, 'PASS', 'FAIL')
        WHEN 'value_set__admission_type' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'stat_mean__length_of_stay' THEN if(abs(observed / 5 - 1) <= 0.5, 'PASS', 'WARN')
        WHEN 'stat_mean__readmission_within_30d' THEN if(abs(observed / 0.15 - 1) <= 0.6, 'PASS', 'WARN')
    END AS status
FROM (SELECT COLUMNS(*)::DOUBLE FROM measured) UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
