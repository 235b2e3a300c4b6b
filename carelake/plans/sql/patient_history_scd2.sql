WITH batches AS (
    SELECT patient_id, insurance_provider, insurance_plan_type,
        [coalesce(insurance_provider, ''), coalesce(insurance_plan_type, '')] AS cover,
        make_date(least(greatest(year(submission_date), 2021), 2024) + 1, 1, 1)::TIMESTAMP AS effective
    FROM insurance_claims
    QUALIFY row_number() OVER (PARTITION BY patient_id, effective ORDER BY submission_date DESC, claim_id DESC) = 1
),
changes AS (
    SELECT * FROM batches QUALIFY cover IS DISTINCT FROM lag(cover) OVER (PARTITION BY patient_id ORDER BY effective)
)
SELECT
    patient_id,
    row_number() OVER history AS scd_version,
    insurance_provider,
    insurance_plan_type,
    effective AS scd_valid_from,
    lead(effective) OVER history AS scd_valid_to,
    scd_valid_to IS NULL AS scd_is_current
FROM changes
WINDOW history AS (PARTITION BY patient_id ORDER BY effective)
