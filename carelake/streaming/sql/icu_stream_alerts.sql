WITH readings AS (
    SELECT
        event_id,
        body ->> 'patient_id' AS patient_id,
        body ->> 'hospital_id' AS hospital_id,
        body ->> 'bed_id' AS bed_id,
        TRY_CAST(body ->> 'timestamp' AS TIMESTAMP) AS event_timestamp,
        TRY_CAST(body ->> 'heart_rate' AS INTEGER) AS heart_rate,
        TRY_CAST(body ->> 'blood_pressure_sys' AS INTEGER) AS blood_pressure_sys,
        TRY_CAST(body ->> 'mean_arterial_pressure' AS INTEGER) AS mean_arterial_pressure,
        TRY_CAST(body ->> 'spo2' AS DOUBLE) AS spo2,
        TRY_CAST(body ->> 'respiration_rate' AS INTEGER) AS respiration_rate,
        TRY_CAST(body ->> 'temperature' AS DOUBLE) AS temperature
    FROM (SELECT event_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM icu_vitals)
),
measures AS (
    UNPIVOT readings ON heart_rate, blood_pressure_sys, mean_arterial_pressure, spo2, respiration_rate, temperature
    INTO NAME vital VALUE alert_value
),
rules(alert_type, alert_severity, vital, direction, bound) AS (
    VALUES
        ('CRITICAL_TACHYCARDIA', 'CRITICAL', 'heart_rate', 1, '150'),
        ('CRITICAL_BRADYCARDIA', 'CRITICAL', 'heart_rate', -1, '40'),
        ('HYPOXIA_CRITICAL', 'CRITICAL', 'spo2', -1, '88'),
        ('HYPOTENSION_CRITICAL', 'CRITICAL', 'mean_arterial_pressure', -1, '65'),
        ('HYPERTENSION_CRITICAL', 'CRITICAL', 'blood_pressure_sys', 1, '200'),
        ('HYPOTHERMIA', 'CRITICAL', 'temperature', -1, '35.0'),
        ('BRADYPNEA', 'CRITICAL', 'respiration_rate', -1, '8'),
        ('HYPOXIA_WARNING', 'WARNING', 'spo2', -1, '92'),
        ('FEVER_HIGH', 'WARNING', 'temperature', 1, '39.5'),
        ('TACHYPNEA', 'WARNING', 'respiration_rate', 1, '30')
)
SELECT
    event_id, alert_type, alert_severity, patient_id, hospital_id, bed_id, event_timestamp, alert_value,
    bound::DOUBLE AS threshold,
    format(
        '[{}] {}: {} (threshold: {})', alert_severity, alert_type,
        if(vital IN ('spo2', 'temperature'), alert_value::VARCHAR, alert_value::BIGINT::VARCHAR), bound
    ) AS alert_message
FROM measures JOIN rules USING (vital)
WHERE sign(alert_value - bound::DOUBLE) = direction
