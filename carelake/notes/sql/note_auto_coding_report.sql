WITH places AS (
    SELECT note_id, clinical_text, term_id, kind, concept, phrase, weight,
        unnest(list_filter(
            range(1, length(clinical_text) + 1), lambda i: letters[i] = lower(phrase[1])
        )) AS start
    FROM (SELECT *, string_split(lower(clinical_text), '') AS letters FROM clinical_notes)
    JOIN clinical_terms ON phrase <> '' AND contains(lower(clinical_text), lower(phrase))
    WHERE kind IN ('condition', 'medication', 'negation', 'icd_keyword')
),
occurrences AS (
    SELECT *, substr(clinical_text, start, length(phrase)) AS written
    FROM places
    WHERE lower(written) = lower(phrase)
        AND (start = 1 OR NOT regexp_matches(substr(clinical_text, start - 1, 1), '[\pL\pN_]'))
        AND NOT regexp_matches(substr(clinical_text, start + length(phrase), 1), '[\pL\pN_]')
),
entities AS (
    SELECT note_id, entity_type, concept, written AS entity, count(DISTINCT start) AS mentions
    FROM (
        SELECT note_id, concept, written, start,
            CASE WHEN kind = 'condition' AND EXISTS (
                SELECT 1 FROM occurrences cue
                WHERE cue.kind = 'negation' AND cue.note_id = found.note_id
                    AND found.start BETWEEN cue.start AND cue.start + length(cue.phrase) + 60
            ) THEN 'negated_finding' ELSE kind END AS entity_type
        FROM occurrences found
        WHERE kind IN ('condition', 'medication')
    )
    GROUP BY ALL
),
codes AS (
    SELECT concept, count(DISTINCT lower(phrase)) AS keywords, max(weight) AS threshold, min(term_id) AS first_term
    FROM clinical_terms
    WHERE kind = 'icd_keyword'
    GROUP BY concept
),
evidence AS (
    SELECT note_id, concept, count(DISTINCT lower(phrase)) AS found
    FROM occurrences
    WHERE kind = 'icd_keyword'
    GROUP BY ALL
),
suggestions AS (
    SELECT note_id, concept AS icd10_code, found / keywords AS confidence,
        row_number() OVER (PARTITION BY note_id ORDER BY found / keywords DESC, first_term) AS suggestion_rank
    FROM evidence JOIN codes USING (concept)
    WHERE found / keywords >= threshold
    QUALIFY suggestion_rank <= 5
),
counts AS (
    SELECT note_id, count(DISTINCT entity) FILTER (entity_type = 'condition') AS conditions,
        count(DISTINCT entity) FILTER (entity_type = 'medication') AS medications
    FROM entities
    GROUP BY note_id
)
SELECT
    icd10_code AS top_icd,
    count(*) AS notes,
    count(DISTINCT patient_id) AS patients,
    avg(coalesce(confidence, 0)) AS avg_confidence,
    avg(coalesce(conditions, 0)) AS avg_conditions,
    avg(coalesce(medications, 0)) AS avg_medications
FROM clinical_notes
LEFT JOIN (SELECT * FROM suggestions WHERE suggestion_rank = 1) USING (note_id)
LEFT JOIN counts USING (note_id)
WHERE length(clinical_text) >= 50
GROUP BY top_icd
