WITH readings AS (
    SELECT
        event_id,
        body ->> 'hospital_id' AS hospital_id,
        TRY_CAST(body ->> 'timestamp' AS TIMESTAMP) AS event_timestamp,
        TRY_CAST(body ->> 'heart_rate' AS INTEGER) AS heart_rate,
        TRY_CAST(body ->> 'spo2' AS DOUBLE) AS spo2,
        TRY_CAST(body ->> 'alarm_triggered' AS BOOLEAN) AS alarm_triggered
    FROM (SELECT event_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM icu_vitals)
)
SELECT
    time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
    hospital_id,
    count(*) AS reading_count,
    count(*) FILTER (alarm_triggered) AS alarm_count,
    avg(heart_rate) AS avg_hr,
    min(spo2) AS min_spo2
FROM readings
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
