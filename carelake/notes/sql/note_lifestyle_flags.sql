WITH per_note AS (
    SELECT note_id, patient_id, list(coalesce(concept, '')) AS found
    FROM clinical_notes
    LEFT JOIN clinical_terms ON kind = 'lifestyle'
        AND phrase <> '' AND CASE WHEN contains(lower(clinical_text), lower(phrase)) THEN regexp_matches(
            lower(clinical_text), '(^|[^\pL\pN_])' || regexp_escape(lower(phrase)) || '([^\pL\pN_]|$)'
        ) ELSE false END
    GROUP BY ALL
)
SELECT
    note_id,
    patient_id,
    'smoking_history' IN found AS smoking_history,
    'alcohol_use' IN found AS alcohol_use,
    'drug_use' IN found AS drug_use,
    'family_history' IN found AS family_history,
    'obesity' IN found AS obesity,
    'sedentary' IN found AS sedentary,
    'poor_diet' IN found AS poor_diet,
    'medication_noncompliance' IN found AS medication_noncompliance
FROM per_note
