SELECT
    admission_id,
    patient_id,
    hospital_id,
    admitted AS admit_date,
    discharged AS discharge_date,
    discharged::DATE - admitted::DATE AS length_of_stay,
    length_of_stay > 30 AS long_stay_flag,
    CASE
        WHEN discharge_status IN ('Dead', 'Deceased') THEN 'Expired'
        WHEN discharge_status = 'Against Medical Advice' THEN 'AMA'
        ELSE discharge_status
    END AS discharge_status
FROM (
    SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
    FROM admissions
)
