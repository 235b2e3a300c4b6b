WITH places AS (
    SELECT note_id, clinical_text, term_id, kind, concept, phrase, weight,
        unnest(list_filter(
            range(1, length(clinical_text) + 1), lambda i: letters[i] = lower(phrase[1])
        )) AS start
    FROM (SELECT *, string_split(lower(clinical_text), '') AS letters FROM clinical_notes)
    JOIN clinical_terms ON phrase <> '' AND contains(lower(clinical_text), lower(phrase))
    WHERE kind IN ('condition', 'medication', 'lab_test', 'severity', 'negation')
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
        WHERE kind <> 'negation'
    )
    GROUP BY ALL
)
SELECT * FROM entities
