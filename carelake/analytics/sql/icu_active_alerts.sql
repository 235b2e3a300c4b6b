WITH readings AS (
    SELECT
        event_id,
        body ->> 'patient_id' AS patient_id,
        body ->> 'hospital_id' AS hospital_id,
        body ->> 'bed_id' AS bed_id,
        TRY_CAST(body ->> 'timestamp' AS TIMESTAMP) AS event_timestamp,
        TRY_CAST(body ->> 'heart_rate' AS INTEGER) AS heart_rate,
        TRY_CAST(body ->> 'spo2' AS DOUBLE) AS spo2,
        TRY_CAST(body ->> 'mean_arterial_pressure' AS INTEGER) AS mean_arterial_pressure,
        TRY_CAST(body ->> 'temperature' AS DOUBLE) AS temperature
    FROM (SELECT event_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM icu_vitals)
)
SELECT
    * EXCLUDE (mean_arterial_pressure, temperature),
    if(spo2 < 88, 4, if(spo2 < 92, 3, if(spo2 < 96, 1, 0))) AS resp_score,
    if(mean_arterial_pressure < 50, 4, if(mean_arterial_pressure < 65, 3, if(mean_arterial_pressure < 75, 1, 0)))
        AS cv_score,
    if(heart_rate NOT BETWEEN 40 AND 150, 3, if(heart_rate NOT BETWEEN 50 AND 130, 2, 0)) AS hr_score
FROM readings
WHERE event_timestamp >= '2024-12-31 23:00:00'
    AND (heart_rate < 40 OR heart_rate > 150 OR spo2 < 88 OR mean_arterial_pressure < 65
        OR temperature < 35 OR temperature > 40)
