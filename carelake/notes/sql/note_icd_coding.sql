WITH places AS (
    SELECT note_id, clinical_text, term_id, kind, concept, phrase, weight,
        unnest(list_filter(
            range(1, length(clinical_text) + 1), lambda i: letters[i] = lower(phrase[1])
        )) AS start
    FROM (SELECT *, string_split(lower(clinical_text), '') AS letters FROM clinical_notes)
    JOIN clinical_terms ON phrase <> '' AND contains(lower(clinical_text), lower(phrase))
    WHERE kind = 'icd_keyword'
),
occurrences AS (
    SELECT *, substr(clinical_text, start, length(phrase)) AS written
    FROM places
    WHERE lower(written) = lower(phrase)
        AND (start = 1 OR NOT regexp_matches(substr(clinical_text, start - 1, 1), '[\pL\pN_]'))
        AND NOT regexp_matches(substr(clinical_text, start + length(phrase), 1), '[\pL\pN_]')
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
)
SELECT note_id, suggestion_rank, icd10_code, confidence FROM suggestions
