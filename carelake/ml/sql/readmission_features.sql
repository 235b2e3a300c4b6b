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
        PARTITION BY admission_id, test_name ORDER BY TRY_CAST(collection_datetime AS TIMESTAMP) DESC,
            result_numeric DESC
    )
),
latest AS (
    SELECT
        admission_id,
        max(result_numeric) FILTER (test_name = 'HbA1c') AS lab_hba1c,
        max(result_numeric) FILTER (test_name = 'Creatinine') AS lab_creatinine,
        max(result_numeric) FILTER (test_name = 'BUN') AS lab_bun,
        max(result_numeric) FILTER (test_name = 'Sodium') AS lab_sodium,
        max(result_numeric) FILTER (test_name = 'Potassium') AS lab_potassium,
        max(result_numeric) FILTER (test_name = 'Hemoglobin') AS lab_hemoglobin,
        max(result_numeric) FILTER (test_name = 'WBC') AS lab_wbc,
        max(result_numeric) FILTER (test_name = 'BNP') AS lab_bnp,
        max(result_numeric) FILTER (test_name = 'Troponin I') AS lab_troponin_i
    FROM last_results
    GROUP BY admission_id
),
coded AS (
    SELECT admission_id, list(coalesce(left(icd10_code, 3), '')) AS codes,
        count(DISTINCT diagnosis_id) FILTER (diagnosis_type IN ('Secondary', 'Comorbidity')) AS comorbidity_count
    FROM admissions LEFT JOIN diagnoses USING (admission_id)
    GROUP BY admission_id
)
SELECT
    admission_id,
    (DATE '2024-12-31' - TRY_CAST(dob AS DATE)) / 365.25 AS age,
    least(greatest(coalesce(los, 0), 0), 365)::INT AS length_of_stay,
    comorbidity_count,
    list_has_any(codes, ['E10', 'E11']) AS has_diabetes,
    'I10' IN codes AS has_hypertension,
    'I50' IN codes AS has_heart_failure,
    'N18' IN codes AS has_ckd,
    'J44' IN codes AS has_copd,
    list_has_any(codes, ['F32', 'F33']) AS has_depression,
    (SELECT count(DISTINCT result_id)
        FROM lab_results WHERE admission_id = stays.admission_id AND abnormal_flag <> 'Normal')
        AS abnormal_lab_count,
    latest.* EXCLUDE admission_id,
    readmission_within_30d AS readmitted_30d
FROM stays
JOIN coded USING (admission_id)
LEFT JOIN latest USING (admission_id)
LEFT JOIN patients USING (patient_id)
WHERE discharge_status IS DISTINCT FROM 'Still Admitted'
