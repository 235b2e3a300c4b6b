WITH headers AS (
    SELECT
        concept AS section,
        '(?i:' || string_agg(regexp_escape(phrase), '|' ORDER BY length(phrase) DESC) || ')[[:space:]]*[:：]'
            || if(concept IN ('assessment', 'plan'), '?', '') || '[[:space:]]*((?s:.*))' AS pattern
    FROM clinical_terms
    WHERE kind = 'section' AND phrase <> ''
    GROUP BY concept
)
SELECT
    note_id,
    section,
    regexp_replace(
        replace(left(regexp_split_to_array(regexp_extract(clinical_text, pattern, 1), '\n[A-Za-z]')[1], 500),
            chr(10), ' '),
        '^[[:space:]]+|[[:space:]]+$', '', 'g'
    ) AS content
FROM clinical_notes JOIN headers ON regexp_matches(clinical_text, pattern)
