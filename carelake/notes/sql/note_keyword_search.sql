SELECT note_id, patient_id, note_type, note_datetime, count(*) AS hits
FROM (SELECT *, lower(unnest(regexp_extract_all(clinical_text, '[\pL\pN]+'))) AS word FROM clinical_notes)
WHERE word IN ('sepsis', 'lactate')
GROUP BY ALL
HAVING count(DISTINCT word) = 2
