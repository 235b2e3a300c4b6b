WITH coded AS (
    SELECT admission_id, list(DISTINCT icd10_code) AS codes
    FROM diagnoses
    WHERE diagnosis_type IN ('Secondary', 'Comorbidity') AND icd10_code IS NOT NULL
    GROUP BY admission_id
)
SELECT
    CASE
        WHEN codes IS NULL THEN 'No comorbidities' WHEN len(codes) <= 2 THEN '1-2 comorbidities'
        WHEN len(codes) <= 5 THEN '3-5 comorbidities' ELSE '6+ comorbidities'
    END AS comorbidity_bucket,
    count(*) AS total_admissions,
    count(*) FILTER (readmission_within_30d) AS readmissions,
    100.0 * sum(readmission_within_30d::INT) / count(readmission_within_30d) AS readmission_rate_pct,
    count(*) FILTER ('E11' IN [left(code, 3) FOR code IN codes]) AS n_diabetes,
    count(*) FILTER ('I10' IN codes) AS n_hypertension,
    count(*) FILTER ('I50' IN [left(code, 3) FOR code IN codes]) AS n_heart_failure,
    count(*) FILTER ('N18' IN [left(code, 3) FOR code IN codes]) AS n_ckd
FROM admissions LEFT JOIN coded USING (admission_id)
GROUP BY comorbidity_bucket
