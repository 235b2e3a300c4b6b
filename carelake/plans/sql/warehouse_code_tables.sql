WITH spelled AS (
    SELECT *, regexp_replace(upper(trim(icd10_code)), '^(...)\.?(.+)', '\1.\2') AS dotted,
        regexp_full_match(dotted, '[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?') AS well_formed
    FROM diagnoses
),
records(code_system, id, code, well_formed, description, category, unit) AS (
    SELECT 'diagnosis', diagnosis_id, if(well_formed, dotted, icd10_code), well_formed, disease_name, disease_category,
        NULL
    FROM spelled
    UNION SELECT 'lab_test', result_id, test_name, NULL, test_name, test_panel, unit FROM lab_results
),
wordings AS (
    SELECT * EXCLUDE (id), count(*) AS copies, (description || category) IS NOT NULL AS whole
    FROM records
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT
    code_system, code, well_formed, description, category, unit,
    (sum(copies) OVER same_code)::BIGINT AS uses,
    count(*) FILTER (whole) OVER same_code AS variants
FROM wordings
WINDOW same_code AS (PARTITION BY code_system, code)
QUALIFY 1 = row_number() OVER (
    same_code ORDER BY whole DESC, unit IS NULL, copies DESC, description NULLS FIRST, category NULLS FIRST, unit
)
