SELECT
    count(*) AS total_records,
    count(*) - count(patient_id) AS null_patient_id,
    count(*) FILTER (floor((DATE '2024-12-31' - TRY_CAST(dob AS DATE)) / 365.25) NOT BETWEEN 0 AND 120) AS invalid_age,
    count(*) - count(TRY_CAST(dob AS DATE)) AS null_dob,
    0::BIGINT AS invalid_gender,
    100.0 * (total_records - null_patient_id - invalid_age) / nullif(total_records, 0) AS quality_score
FROM patients
