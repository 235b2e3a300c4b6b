SELECT 'patients' AS table_name, true AS cleaned, 1 AS stage, count(*) AS rows_read, count(*) AS rows_written,
    count(DISTINCT patient_id) AS distinct_ids
FROM patients
UNION ALL SELECT 'admissions', true, 2, count(*), count(*), count(DISTINCT admission_id) FROM admissions
UNION ALL SELECT 'appointments', false, 2, count(*), count(*), count(DISTINCT appointment_id) FROM appointments
UNION ALL SELECT 'insurance_claims', false, 2, count(*), count(*), count(DISTINCT claim_id) FROM insurance_claims
UNION ALL SELECT 'emergency_visits', false, 2, count(*), count(*), count(DISTINCT visit_id) FROM emergency_visits
UNION ALL SELECT 'diagnoses', false, 3, count(*), count(*), count(DISTINCT diagnosis_id) FROM diagnoses
UNION ALL SELECT 'lab_results', true, 3, count(*), count(*), count(DISTINCT result_id) FROM lab_results
UNION ALL SELECT 'billing', false, 3, count(*), count(*), count(DISTINCT invoice_id) FROM billing
UNION ALL SELECT 'clinical_notes', false, 3, count(*), count(*), count(DISTINCT note_id) FROM clinical_notes
UNION ALL SELECT 'icu_vitals', false, 3, count(*), count(*), count(DISTINCT event_id) FROM icu_vitals
