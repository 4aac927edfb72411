-- From texts (file_path, separator, text), gives one row per field. The header is record 0.
-- A record with bad quoting is broken and holds all that follows it.
WITH tokens AS (
    SELECT file_path, separator, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(text || chr(10),
                        replace('(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)[,\r\n]|(?s:.+)', ',', separator)) AS found
          FROM texts)
),
lines AS (
    SELECT *, left(token, -1) AS field,
           count(*) FILTER (right(token, 1) <> separator) OVER (
               PARTITION BY file_path ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
),
records AS (SELECT * FROM lines QUALIFY sum(length(token)) OVER (PARTITION BY file_path, line) > 1)
SELECT file_path,
       dense_rank() OVER (PARTITION BY file_path ORDER BY line) - 1 AS record_no,
       row_number() OVER (PARTITION BY file_path, line ORDER BY place) AS column_no,
       count(*) OVER (PARTITION BY file_path, line) AS n_fields,
       bool_or(field LIKE '"%' AND NOT regexp_full_match(field, '"(?:[^"]|"")*"')) OVER (PARTITION BY file_path, line) AS broken,
       CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS text
FROM records
