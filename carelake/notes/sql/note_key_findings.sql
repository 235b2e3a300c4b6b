WITH cut AS (
    SELECT
        note_id,
        clinical_text,
        [
            regexp_replace(piece, '^[[:space:]]+|[[:space:]]+$', '', 'g')
            FOR piece IN regexp_split_to_array(clinical_text, '[.!?]+')
        ] AS pieces,
        [
            word FOR word IN [
                'sepsis', 'hemorrhage', 'stroke', 'MI', 'STEMI', 'arrest', 'critical', 'urgent', 'elevated troponin',
                'respiratory failure', 'hypotension', 'altered mental'
            ] IF contains(lower(clinical_text), lower(word))
        ] AS risks
    FROM clinical_notes
)
SELECT
    note_id,
    coalesce(array_to_string([
        piece FOR piece IN pieces IF length(piece) > 20 AND regexp_matches(
            lower(piece),
            'elevated|decreased|abnormal|critical|urgent|rule out|consistent with|suggestive of|diagnosis|recommend|'
            || 'ordered|started|initiated|increased|worsening'
        )
    ][:5], ' | '), '') AS key_findings,
    len(risks) AS risk_count,
    risks[1] AS top_risk,
    len(regexp_extract_all(clinical_text, '[^[:space:]]+')) AS word_count
FROM cut
