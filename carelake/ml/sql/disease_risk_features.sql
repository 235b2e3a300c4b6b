WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
),
last_results AS (
    SELECT *
    FROM lab_results
    WHERE result_numeric IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id, test_name ORDER BY TRY_CAST(collection_datetime AS TIMESTAMP) DESC, result_numeric DESC
    )
),
latest AS (
    SELECT
        patient_id,
        max(result_numeric) FILTER (test_name = 'HbA1c') AS lab_hba1c,
        max(result_numeric) FILTER (test_name = 'Glucose') AS lab_glucose,
        max(result_numeric) FILTER (test_name = 'Creatinine') AS lab_creatinine,
        max(result_numeric) FILTER (test_name = 'BUN') AS lab_bun,
        max(result_numeric) FILTER (test_name = 'Potassium') AS lab_potassium,
        max(result_numeric) FILTER (test_name = 'Sodium') AS lab_sodium,
        max(result_numeric) FILTER (test_name = 'Hemoglobin') AS lab_hemoglobin,
        max(result_numeric) FILTER (test_name = 'WBC') AS lab_wbc,
        max(result_numeric) FILTER (test_name = 'BNP') AS lab_bnp,
        max(result_numeric) FILTER (test_name = 'LDL Cholesterol') AS lab_ldl_cholesterol,
        max(result_numeric) FILTER (test_name = 'HDL Cholesterol') AS lab_hdl_cholesterol,
        max(result_numeric) FILTER (test_name = 'Total Cholesterol') AS lab_total_cholesterol,
        max(result_numeric) FILTER (test_name = 'TSH') AS lab_tsh,
        max(result_numeric) FILTER (test_name = 'Troponin I') AS lab_troponin_i
    FROM last_results
    GROUP BY patient_id
),
coded AS (
    SELECT patient_id, list(coalesce(left(icd10_code, 3), '')) AS codes
    FROM patients LEFT JOIN diagnoses USING (patient_id)
    GROUP BY patient_id
)
SELECT
    patient_id,
    (DATE '2024-12-31' - TRY_CAST(dob AS DATE)) / 365.25 AS age,
    dense_rank() OVER (ORDER BY insurance_plan_type NULLS LAST) - 1 AS plan_code,
    (SELECT count(*) FROM stays WHERE patient_id = p.patient_id) AS n_admissions,
    (SELECT avg(coalesce(los, 0)) FROM stays WHERE patient_id = p.patient_id) AS avg_los,
    (
        SELECT count(DISTINCT result_id) FROM lab_results
        WHERE patient_id = p.patient_id AND abnormal_flag IN ('H', 'HH', 'L', 'LL')
    ) AS abnormal_lab_count,
    latest.* EXCLUDE patient_id,
    list_has_any(codes, ['E10', 'E11']) AS target_diabetes,
    'I10' IN codes AS target_hypertension,
    'I50' IN codes AS target_heart_failure,
    'N18' IN codes AS target_ckd
FROM patients p JOIN coded USING (patient_id) LEFT JOIN latest USING (patient_id)
