WITH {{feed_files}},
files AS (FROM feed_files),
{{file_rows}},
given AS (SELECT file_path, column_no, text AS value FROM fields WHERE record_no > 0 AND text NOT IN {{missing_tokens}})
SELECT file_path, column_no::INTEGER AS column_no, text AS column_name, count(value) AS n_values,
       n_records - count(value) AS n_missing,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'float'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'text' END AS inferred_type,
       CASE WHEN text IN ('cod_area', 'cod_tel', 'telefono', 'cp', 'CP') THEN 'text' ELSE inferred_type END AS read_type
FROM fields JOIN verdicts USING (file_path) LEFT JOIN given USING (file_path, column_no)
WHERE record_no = 0
GROUP BY file_path, fields.column_no, text, n_records
