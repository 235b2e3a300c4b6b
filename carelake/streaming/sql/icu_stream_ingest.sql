WITH readings AS (
    SELECT
        event_id,
        body ->> 'patient_id' AS patient_id,
        body ->> 'hospital_id' AS hospital_id,
        body ->> 'bed_id' AS bed_id,
        TRY_CAST(body ->> 'timestamp' AS TIMESTAMP) AS event_timestamp,
        TRY_CAST(body ->> 'heart_rate' AS INTEGER) AS heart_rate,
        TRY_CAST(body ->> 'blood_pressure_sys' AS INTEGER) AS blood_pressure_sys,
        TRY_CAST(body ->> 'blood_pressure_dia' AS INTEGER) AS blood_pressure_dia,
        TRY_CAST(body ->> 'mean_arterial_pressure' AS INTEGER) AS mean_arterial_pressure,
        TRY_CAST(body ->> 'spo2' AS DOUBLE) AS spo2,
        TRY_CAST(body ->> 'respiration_rate' AS INTEGER) AS respiration_rate,
        TRY_CAST(body ->> 'temperature' AS DOUBLE) AS temperature
    FROM (SELECT event_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM icu_vitals)
)
SELECT
    *,
    blood_pressure_sys - blood_pressure_dia AS pulse_pressure,
    heart_rate / if(blood_pressure_sys > 0, blood_pressure_sys, 1) AS shock_index,
    heart_rate < 40 OR heart_rate > 150 OR spo2 < 88 OR mean_arterial_pressure < 65
        OR temperature < 35 OR temperature > 40 AS is_critical_vitals
FROM readings
