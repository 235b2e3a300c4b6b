WITH graded AS (
    SELECT
        note_id,
        hospital_id,
        note_datetime,
        CASE
            WHEN regexp_matches(lower(clinical_text), '^[[:space:]]*$|normal|no acute|unremarkable|clear') THEN 0
            WHEN regexp_matches(lower(clinical_text), 'cancer|malignant|malignancy|tumor|mass|carcinoma') THEN 4
            WHEN regexp_matches(lower(clinical_text), 'suspicious|birads 4|birads 5|nodule|lesion') THEN 3
            WHEN regexp_matches(lower(clinical_text), 'pneumonia|consolidation|infiltrate|effusion|opacity') THEN 2
            ELSE 1
        END AS finding_class,
        is_signed IS NOT TRUE AS pending,
        pending AND finding_class >= 3 AS urgent
    FROM clinical_notes
    WHERE note_type = 'Radiology'
)
SELECT
    * EXCLUDE note_datetime,
    if(urgent, row_number() OVER (PARTITION BY hospital_id, urgent ORDER BY note_datetime, note_id), NULL)
        AS queue_position
FROM graded
