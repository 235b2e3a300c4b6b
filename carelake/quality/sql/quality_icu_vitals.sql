WITH readings AS (
    SELECT
        event_id,
        body ->> 'patient_id' AS patient_id,
        body ->> 'timestamp' AS timestamp,
        TRY_CAST(body ->> 'heart_rate' AS INTEGER) AS heart_rate,
        TRY_CAST(body ->> 'blood_pressure_sys' AS INTEGER) AS blood_pressure_sys,
        TRY_CAST(body ->> 'spo2' AS DOUBLE) AS spo2,
        TRY_CAST(body ->> 'temperature' AS DOUBLE) AS temperature,
        TRY_CAST(body ->> 'respiration_rate' AS INTEGER) AS respiration_rate
    FROM (SELECT event_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM icu_vitals)
),
measured AS (
    SELECT
        avg(if(patient_id IS NULL, 100, 0)) AS not_null__patient_id,
        avg(if(timestamp IS NULL, 100, 0)) AS not_null__timestamp,
        coalesce(avg(100 * (heart_rate NOT BETWEEN 10 AND 250)::INT), 0) AS range__heart_rate,
        coalesce(avg(100 * (blood_pressure_sys NOT BETWEEN 40 AND 300)::INT), 0) AS range__blood_pressure_sys,
        coalesce(avg(100 * (spo2 NOT BETWEEN 50 AND 100)::INT), 0) AS range__spo2,
        coalesce(avg(100 * (temperature NOT BETWEEN 25 AND 45)::INT), 0) AS range__temperature,
        coalesce(avg(100 * (respiration_rate NOT BETWEEN 0 AND 100)::INT), 0) AS range__respiration_rate,
        avg(heart_rate::DOUBLE) AS stat_mean__heart_rate,
        avg(spo2::DOUBLE) AS stat_mean__spo2
    FROM readings
)
SELECT
    check_name,
    observed,
    CASE check_name
        WHEN 'not_null__patient_id' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'not_null__timestamp' THEN if(observed <= 0, 'PASS', 'FAIL')
        WHEN 'range__heart_rate' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'range__blood_pressure_sys' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'range__spo2' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'range__temperature' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'range__respiration_rate' THEN if(observed <= 1, 'PASS', 'FAIL')
        WHEN 'stat_mean__heart_rate' THEN if(abs(observed / 78 - 1) <= 0.3, 'PASS', 'WARN')
        WHEN 'stat_mean__spo2' THEN if(abs(observed / 97 - 1) <= 0.1, 'PASS', 'WARN')
    END AS status
FROM (SELECT COLUMNS(*)::DOUBLE FROM measured) UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
