WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, string_split(text, chr(10)) AS lines,
           list_filter(lines, lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS worded_lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
runs AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER eight AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place
          FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT (base_failed OR 100 * n_dup_lines > 70 * len(lines) OR 100 * n_symbols > 4 * strlen(text)
            OR 100 * len(regexp_extract_all(text, '\p{Lu}')) > 30 * strlen(text) OR word_chars > 25 * n_words) AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
