WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, width, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS start
          FROM texts WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT id AS doc_id, width, unnest(starts) AS start,
           unnest(list_transform(starts, lambda first: array_to_string(words[first:first + width - 1], ' '))) AS passage
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts
          FROM texts, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item)
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item_id, unnest(range(start, start + width)) AS position
    FROM document_windows JOIN item_windows USING (width, passage)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
GROUP BY id
