WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
)
SELECT
    patient_id,
    gender,
    address_state,
    insurance_plan_type,
    2024 - year(TRY_CAST(dob AS DATE)) AS age,
    (SELECT count(*) FROM stays WHERE patient_id = p.patient_id) AS total_admissions,
    (SELECT count(*) FROM stays WHERE patient_id = p.patient_id AND readmission_within_30d) AS readmissions_30d,
    (SELECT avg(los) FROM stays WHERE patient_id = p.patient_id) AS avg_los,
    (SELECT max(admitted)::DATE FROM stays WHERE patient_id = p.patient_id) AS last_admission_date,
    (SELECT count(*) FROM appointments WHERE patient_id = p.patient_id) AS total_appointments,
    (SELECT count(*) FROM appointments WHERE patient_id = p.patient_id AND appointment_status = 'No-Show')
        AS no_show_count,
    (SELECT count(DISTINCT icd10_code) FROM diagnoses WHERE patient_id = p.patient_id) AS unique_diagnoses,
    (SELECT count(DISTINCT icd10_code) FROM diagnoses WHERE patient_id = p.patient_id AND chronic_flag)
        AS chronic_conditions,
    (SELECT sum(gross_amount) FROM billing WHERE patient_id = p.patient_id) AS total_gross_charges,
    (SELECT sum(patient_paid) FROM billing WHERE patient_id = p.patient_id) AS total_patient_payments,
    (SELECT count(DISTINCT result_id) FROM lab_results WHERE patient_id = p.patient_id) AS total_lab_results,
    (SELECT count(DISTINCT result_id) FROM lab_results WHERE patient_id = p.patient_id AND critical_flag)
        AS critical_lab_count
FROM patients p
