WITH cells AS (
    UNPIVOT (SELECT admission_id AS row_id, COLUMNS(*)::VARCHAR FROM admissions)
    ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE content
),
matches AS (
    SELECT row_id, string_agg(column_name, ',' ORDER BY column_name) AS matched_columns
    FROM cells
    WHERE content ILIKE '%transfer%'
    GROUP BY row_id
)
SELECT admission_id, patient_id, hospital_id, admission_type, admission_source, discharge_status, matched_columns
FROM admissions JOIN matches ON row_id = admission_id
