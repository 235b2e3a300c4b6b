WITH affected AS (
    SELECT address_state, disease_name, patient_id
    FROM diagnoses JOIN patients USING (patient_id)
    WHERE chronic_flag AND disease_name IN (
        'Essential Hypertension', 'Type 2 Diabetes Mellitus', 'Heart Failure, Unspecified', 'COPD with Exacerbation'
    )
)
SELECT
    address_state,
    disease_name,
    count(DISTINCT patient_id) AS patient_count,
    100.0 * patient_count / any_value(in_state) AS state_prevalence_pct
FROM (SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY address_state) AS in_state FROM affected)
GROUP BY address_state, disease_name
