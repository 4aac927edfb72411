WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> '')
),
windows AS (
    SELECT *, line || chr(10) || lead(line) OVER onward || chr(10) || lead(line, 2) OVER onward AS three
    FROM lines WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
occurrences AS (
    SELECT *, coalesce(regexp_matches(three, '[^\x20\x09-\x0D]'), false)
              AND row_number() OVER (PARTITION BY three ORDER BY doc_id, place) > 1 AS later
    FROM windows
),
judged AS (SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS removed FROM occurrences)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), left(any_value(text), 0)) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
