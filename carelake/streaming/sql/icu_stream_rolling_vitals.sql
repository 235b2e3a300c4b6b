WITH readings AS (
    SELECT
        event_id,
        body ->> 'patient_id' AS patient_id,
        body ->> 'hospital_id' AS hospital_id,
        body ->> 'bed_id' AS bed_id,
        TRY_CAST(body ->> 'timestamp' AS TIMESTAMP) AS event_timestamp,
        TRY_CAST(body ->> 'heart_rate' AS INTEGER) AS heart_rate,
        TRY_CAST(body ->> 'mean_arterial_pressure' AS INTEGER) AS mean_arterial_pressure,
        TRY_CAST(body ->> 'spo2' AS DOUBLE) AS spo2,
        TRY_CAST(body ->> 'respiration_rate' AS INTEGER) AS respiration_rate,
        TRY_CAST(body ->> 'temperature' AS DOUBLE) AS temperature,
        TRY_CAST(body ->> 'alarm_triggered' AS BOOLEAN) AS alarm_triggered
    FROM (SELECT event_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM icu_vitals)
)
SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    patient_id, hospital_id, bed_id,
    avg(heart_rate) AS avg_hr, min(heart_rate) AS min_hr, max(heart_rate) AS max_hr,
    avg(spo2) AS avg_spo2, min(spo2) AS min_spo2,
    avg(mean_arterial_pressure) AS avg_map, avg(respiration_rate) AS avg_rr, avg(temperature) AS avg_temp,
    sum(alarm_triggered::INT)::BIGINT AS alarm_count,
    sum((heart_rate < 40 OR heart_rate > 150 OR spo2 < 88 OR mean_arterial_pressure < 65
        OR temperature < 35 OR temperature > 40)::INT)::BIGINT AS critical_count,
    count(*) AS reading_count
FROM (SELECT *, date_trunc('minute', event_timestamp) - to_minutes(unnest(range(5))) AS window_start FROM readings)
WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(event_timestamp) FROM readings)
GROUP BY window_start, patient_id, hospital_id, bed_id
