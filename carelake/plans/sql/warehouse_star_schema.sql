WITH labs AS (
    WITH typed AS (
        SELECT
            result_id, patient_id, test_name, result_numeric,
            TRY_CAST(collection_datetime AS TIMESTAMP) AS collection_datetime,
            TRY_CAST(resulted_datetime AS TIMESTAMP) AS resulted_datetime,
            result_status IS NOT DISTINCT FROM 'Corrected' AS corrected
        FROM lab_results SEMI JOIN patients USING (patient_id)
    )
    SELECT *
    FROM typed
    WHERE test_name IS NOT NULL AND collection_datetime IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY result_id
        ORDER BY corrected DESC, resulted_datetime DESC, result_numeric DESC, patient_id DESC, test_name DESC,
            collection_datetime DESC
    )
),
facts(fact_table, patient_id, moment, amount, own_provider) AS (
    SELECT 'fact_admissions', patient_id, TRY_CAST(admit_date AS TIMESTAMP), actual_cost, NULL FROM admissions
    UNION ALL SELECT 'fact_billing', patient_id, service_date, gross_amount, NULL FROM billing
    UNION ALL SELECT 'fact_claims', patient_id, submission_date, claim_amount, insurance_provider FROM insurance_claims
    UNION ALL SELECT 'fact_lab_results', patient_id, collection_datetime, NULL, NULL FROM labs
),
described AS (
    SELECT fact_table, date_trunc('quarter', moment)::DATE AS quarter_start,
        array_to_string(list_transform(
            string_split(trim(address_state), ' '), lambda word: upper(word[1]) || lower(word[2:])), ' ') AS address_state,
        if(fact_table = 'fact_claims', own_provider, insurance_provider) AS insurance_provider,
        patients.patient_id, amount
    FROM facts LEFT JOIN patients ON patients.patient_id = facts.patient_id
)
SELECT fact_table, quarter_start, address_state, insurance_provider, count(*) AS fact_rows,
    count(*) - count(patient_id) AS unknown_patient_rows, count(DISTINCT patient_id) AS known_patients,
    sum(amount) FILTER (isfinite(amount)) AS total_amount
FROM described
GROUP BY ALL
