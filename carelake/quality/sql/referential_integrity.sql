WITH links(child_table, child_column) AS (
    SELECT unnest([
        'admissions', 'diagnoses', 'lab_results', 'clinical_notes', 'appointments', 'billing', 'insurance_claims',
        'emergency_visits'
    ]), 'patient_id'
    UNION ALL SELECT unnest(['diagnoses', 'lab_results', 'clinical_notes']), 'admission_id'
),
children(child_table, child_column, id) AS (
    SELECT 'admissions', 'patient_id', patient_id FROM admissions
    UNION ALL SELECT 'diagnoses', 'patient_id', patient_id FROM diagnoses
    UNION ALL SELECT 'lab_results', 'patient_id', patient_id FROM lab_results
    UNION ALL SELECT 'clinical_notes', 'patient_id', patient_id FROM clinical_notes
    UNION ALL SELECT 'appointments', 'patient_id', patient_id FROM appointments
    UNION ALL SELECT 'billing', 'patient_id', patient_id FROM billing
    UNION ALL SELECT 'insurance_claims', 'patient_id', patient_id FROM insurance_claims
    UNION ALL SELECT 'emergency_visits', 'patient_id', patient_id FROM emergency_visits
    UNION ALL SELECT 'diagnoses', 'admission_id', admission_id FROM diagnoses
    UNION ALL SELECT 'lab_results', 'admission_id', admission_id FROM lab_results
    UNION ALL SELECT 'clinical_notes', 'admission_id', admission_id FROM clinical_notes
),
parents(child_column, id, known) AS (
    SELECT 'patient_id', patient_id, true FROM patients UNION ALL SELECT 'admission_id', admission_id,
        true FROM admissions
)
SELECT
    child_table,
    child_column,
    count(children.child_table) AS child_rows,
    child_rows - count(id) AS null_keys,
    count(id) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (known IS NULL) AS orphan_keys,
    if(orphan_rows = 0, 'PASS', 'FAIL') AS status
FROM links LEFT JOIN children USING (child_table, child_column) LEFT JOIN parents USING (child_column, id)
GROUP BY child_table, child_column
