WITH readings AS (
    SELECT
        event_id,
        body ->> 'patient_id' AS patient_id,
        TRY_CAST(body ->> 'heart_rate' AS INTEGER) AS heart_rate,
        TRY_CAST(body ->> 'blood_pressure_sys' AS INTEGER) AS blood_pressure_sys,
        TRY_CAST(body ->> 'blood_pressure_dia' AS INTEGER) AS blood_pressure_dia,
        TRY_CAST(body ->> 'mean_arterial_pressure' AS INTEGER) AS mean_arterial_pressure,
        TRY_CAST(body ->> 'spo2' AS DOUBLE) AS spo2,
        TRY_CAST(body ->> 'respiration_rate' AS INTEGER) AS respiration_rate,
        TRY_CAST(body ->> 'temperature' AS DOUBLE) AS temperature,
        TRY_CAST(body ->> 'alarm_triggered' AS BOOLEAN) AS alarm_triggered,
        TRY_CAST(body ->> 'on_ventilator' AS BOOLEAN) AS on_ventilator
    FROM (SELECT event_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM icu_vitals)
)
SELECT
    patient_id,
    avg(heart_rate) AS heart_rate_mean,
    min(heart_rate)::DOUBLE AS heart_rate_min,
    max(heart_rate)::DOUBLE AS heart_rate_max,
    stddev_samp(heart_rate) AS heart_rate_std,
    avg(blood_pressure_sys) AS blood_pressure_sys_mean,
    min(blood_pressure_sys)::DOUBLE AS blood_pressure_sys_min,
    max(blood_pressure_sys)::DOUBLE AS blood_pressure_sys_max,
    stddev_samp(blood_pressure_sys) AS blood_pressure_sys_std,
    avg(blood_pressure_dia) AS blood_pressure_dia_mean,
    min(blood_pressure_dia)::DOUBLE AS blood_pressure_dia_min,
    max(blood_pressure_dia)::DOUBLE AS blood_pressure_dia_max,
    stddev_samp(blood_pressure_dia) AS blood_pressure_dia_std,
    avg(mean_arterial_pressure) AS mean_arterial_pressure_mean,
    min(mean_arterial_pressure)::DOUBLE AS mean_arterial_pressure_min,
    max(mean_arterial_pressure)::DOUBLE AS mean_arterial_pressure_max,
    stddev_samp(mean_arterial_pressure) AS mean_arterial_pressure_std,
    avg(spo2) AS spo2_mean,
    min(spo2)::DOUBLE AS spo2_min,
    max(spo2)::DOUBLE AS spo2_max,
    stddev_samp(spo2) AS spo2_std,
    avg(respiration_rate) AS respiration_rate_mean,
    min(respiration_rate)::DOUBLE AS respiration_rate_min,
    max(respiration_rate)::DOUBLE AS respiration_rate_max,
    stddev_samp(respiration_rate) AS respiration_rate_std,
    avg(temperature) AS temperature_mean,
    min(temperature)::DOUBLE AS temperature_min,
    max(temperature)::DOUBLE AS temperature_max,
    stddev_samp(temperature) AS temperature_std,
    count(heart_rate) AS n_readings,
    count(*) FILTER (alarm_triggered) AS alarm_count,
    count(*) FILTER (heart_rate < 40 OR heart_rate > 150 OR spo2 < 88 OR mean_arterial_pressure < 65
        OR temperature < 35 OR temperature > 40) AS critical_count,
    alarm_count / greatest(n_readings, 1) AS alarm_rate,
    heart_rate_mean / if(blood_pressure_sys_mean = 0, 1, blood_pressure_sys_mean) AS shock_index,
    bool_or(on_ventilator) IS TRUE AS on_vent_flag,
    (spo2_min < 88) IS TRUE AS hypoxia,
    (heart_rate_max > 120) IS TRUE AS tachycardia,
    (temperature_max > 39) IS TRUE AS fever,
    EXISTS (
        FROM admissions WHERE patient_id = readings.patient_id AND discharge_status IN ('Expired', 'Dead', 'Deceased')
    ) AS mortality
FROM readings
WHERE patient_id IS NOT NULL
GROUP BY patient_id
