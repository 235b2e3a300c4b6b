WITH typed AS (
    SELECT * REPLACE (
        if(gdpr_erasure_flag, 'ERASED', first_name) AS first_name,
        if(gdpr_erasure_flag, 'ERASED', last_name) AS last_name,
        TRY_CAST(dob AS DATE) AS dob,
        TRY_CAST(registration_date AS DATE) AS registration_date
    )
    FROM patients
)
SELECT
    patient_id,
    first_name,
    last_name,
    left(first_name, 1) || '***' AS first_name_masked,
    if(gender IN ('M', 'Male', 'MALE', 'm'), 'M', if(gender IN ('F', 'Female', 'FEMALE', 'f'), 'F', 'O')) AS gender,
    dob,
    floor((DATE '2024-12-31' - dob) / 365.25)::INT AS age,
    age BETWEEN 0 AND 120 AS age_valid_flag,
    upper(trim(blood_group, ' ')) AS blood_group,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(address_state, ' '), ' ')], ' ')
        AS address_state,
    registration_date,
    '1.0' AS etl_version
FROM typed
