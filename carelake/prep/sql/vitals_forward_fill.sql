WITH readings AS (
    SELECT
        event_id,
        body ->> 'patient_id' AS patient_id,
        TRY_CAST(body ->> 'timestamp' AS TIMESTAMP) AS event_timestamp,
        TRY_CAST(body ->> 'heart_rate' AS INTEGER) AS heart_rate,
        TRY_CAST(body ->> 'spo2' AS DOUBLE) AS spo2,
        TRY_CAST(body ->> 'temperature' AS DOUBLE) AS temperature
    FROM (SELECT event_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM icu_vitals)
),
filled AS (
    SELECT
        event_id, patient_id, event_timestamp,
        last_value(heart_rate IGNORE NULLS) OVER so_far AS heart_rate,
        last_value(spo2 IGNORE NULLS) OVER so_far AS spo2,
        last_value(temperature IGNORE NULLS) OVER so_far AS temperature,
        list_count([readings.heart_rate, readings.spo2, readings.temperature]) AS measured
    FROM readings
    WHERE patient_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW so_far AS (PARTITION BY patient_id ORDER BY event_timestamp, event_id)
)
SELECT * EXCLUDE measured, list_count([heart_rate, spo2, temperature]) - measured AS filled_count FROM filled
