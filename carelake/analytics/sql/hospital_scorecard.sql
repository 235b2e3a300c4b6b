WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
),
recent_stays AS (SELECT * FROM stays WHERE admitted >= '2024-01-01'),
recent_visits AS (SELECT DISTINCT * FROM emergency_visits WHERE arrival_datetime >= '2024-01-01'),
hospitals AS (
    SELECT hospital_id FROM admissions UNION SELECT hospital_id FROM emergency_visits
    UNION SELECT hospital_id FROM billing UNION SELECT hospital_id FROM patients
)
SELECT
    hospital_id,
    (SELECT 100 * avg(readmission_within_30d::INT) FROM recent_stays WHERE hospital_id = h.hospital_id)
        AS readmission_rate_30d_pct,
    (
        SELECT avg(if(discharge_status IN ('Expired', 'Dead', 'Deceased'), 100, 0))
        FROM recent_stays WHERE hospital_id = h.hospital_id
    ) AS mortality_rate_pct,
    (SELECT avg(los) FROM recent_stays WHERE hospital_id = h.hospital_id) AS avg_los_days,
    (SELECT avg(wait_time_minutes) FROM recent_visits WHERE hospital_id = h.hospital_id) AS avg_ed_wait_minutes,
    (SELECT 100 * avg(left_without_seen::INT) FROM recent_visits WHERE hospital_id = h.hospital_id) AS lwbs_rate_pct,
    (SELECT avg(gross_amount) FROM billing WHERE hospital_id = h.hospital_id AND billing_date >= '2024-01-01')
        AS avg_charge_per_service,
    (SELECT count(*) FROM recent_stays WHERE hospital_id = h.hospital_id) AS total_admissions,
    (SELECT count(*) FROM recent_visits WHERE hospital_id = h.hospital_id) AS total_ed_visits,
    (SELECT count(*) FROM patients WHERE hospital_id = h.hospital_id) AS total_patients
FROM hospitals h
WHERE hospital_id IS NOT NULL
