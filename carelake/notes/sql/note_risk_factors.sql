WITH places AS (
    SELECT note_id, clinical_text, term_id, kind, concept, phrase, weight,
        unnest(list_filter(
            range(1, length(clinical_text) + 1), lambda i: letters[i] = lower(phrase[1])
        )) AS start
    FROM (SELECT *, string_split(lower(clinical_text), '') AS letters FROM clinical_notes)
    JOIN clinical_terms ON phrase <> '' AND contains(lower(clinical_text), lower(phrase))
    WHERE kind IN ('risk_factor', 'risk_veto')
),
occurrences AS (
    SELECT *, substr(clinical_text, start, length(phrase)) AS written
    FROM places
    WHERE lower(written) = lower(phrase)
        AND (start = 1 OR NOT regexp_matches(substr(clinical_text, start - 1, 1), '[\pL\pN_]'))
        AND NOT regexp_matches(substr(clinical_text, start + length(phrase), 1), '[\pL\pN_]')
),
known_factors AS (
    SELECT concept, max(weight) AS weight, min(term_id) AS first_term
    FROM clinical_terms
    WHERE kind = 'risk_factor'
    GROUP BY concept
),
affirmed AS (
    SELECT note_id, concept, left(any_value(clinical_text), min(start) - 1) AS text_before
    FROM occurrences
    WHERE kind = 'risk_factor' AND NOT regexp_matches(
        lower(right(left(clinical_text, start - 1), 80)),
        'denies|denied|no |not |without|negative for|absence of|rules out'
    )
    GROUP BY ALL
),
factors AS (
    SELECT *
    FROM affirmed
    ANTI JOIN (SELECT note_id, concept FROM occurrences WHERE kind = 'risk_veto') USING (note_id, concept)
    JOIN known_factors USING (concept)
)
SELECT
    note_id,
    concept AS factor,
    weight,
    if(concept = 'pack_years', TRY_CAST(regexp_extract(text_before, '(\d+(\.\d+)?)\s+$', 1) AS DOUBLE), NULL)
        AS pack_years
FROM factors
