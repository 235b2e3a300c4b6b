SELECT
    patient_id,
    if(gdpr_erasure_flag, 'ERASED', first_name) AS first_name,
    if(gdpr_erasure_flag, 'ERASED', last_name) AS last_name,
    if(gdpr_erasure_flag, 'ERASED', dob) AS dob,
    if(gdpr_erasure_flag, 'ERASED', phone_hash) AS phone_hash,
    if(gdpr_erasure_flag, 'ERASED', email_hash) AS email_hash,
    if(gdpr_erasure_flag, 'ERASED', address_city) AS address_city,
    if(gdpr_erasure_flag, 'ERASED', address_zip) AS address_zip,
    hospital_id,
    gdpr_erasure_flag
FROM patients
