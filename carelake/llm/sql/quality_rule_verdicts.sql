WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda first: words[first:first + 2])) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT position) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS position
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 2 * coalesce(repeats.n_repeat_words, 0) > n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 10 * n_symbols <= n_words
           AND 2 * n_dup_lines <= len(lines)
           AND 2 * length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) >= word_chars
           AND 2 * length(regexp_replace(body, '\P{Lu}+', '', 'g')) <= word_chars
           AND 4 * len(regexp_extract_all(body, '!')) <= n_words
           AND 10 * len(list_filter(lines, lambda line: suffix(line, '...') OR suffix(line, '…'))) <= 3 * len(lines)
           AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
