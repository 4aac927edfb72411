-- From files (file_path, source, body), defines fields, headers and common_rows of the well-formed files,
-- all that judged_rows defines, verdicts and loadable_files.
texts AS (SELECT file_path, ',' AS separator, regexp_replace(TRY(decode(body)), '^\x{FEFF}', '') AS text FROM files),
all_fields AS ({{csv_fields}}),
fields AS (
    SELECT * FROM all_fields
    WHERE file_path IN (SELECT file_path FROM all_fields GROUP BY file_path
                        HAVING NOT bool_or(broken) AND max(n_fields) = arg_min(n_fields, record_no))
),
headers AS (SELECT file_path, list(text ORDER BY column_no) AS names FROM fields WHERE record_no = 0 GROUP BY file_path),
{{source_headers}},
positions AS (
    SELECT file_path, header, common, required, list_position(names, header) AS column_no
    FROM files JOIN headers USING (file_path) JOIN source_headers USING (source)
),
cells AS (SELECT * FROM fields LEFT JOIN positions USING (file_path, column_no) WHERE record_no > 0),
common_rows AS ({{common_from_cells}}),
{{judged_rows}},
verdicts AS (
    SELECT file_path, source,
           CASE WHEN NOT coalesce(well_formed, false) THEN 'malformed' WHEN absent IS NOT NULL THEN 'missing_columns'
                WHEN n_bad > 0 THEN 'invalid_rows' ELSE 'ok' END AS verdict,
           CASE WHEN well_formed THEN coalesce(n, 0) END AS n_records,
           absent AS missing_headers,
           CASE WHEN well_formed AND absent IS NULL THEN coalesce(n_bad, 0) END AS n_invalid
    FROM files
    LEFT JOIN (SELECT file_path, true AS well_formed,
                      string_agg(header, ',' ORDER BY header) FILTER (required AND column_no IS NULL) AS absent
               FROM positions GROUP BY file_path) USING (file_path)
    LEFT JOIN (SELECT file_path, count(*) AS n, count(*) FILTER (len(violations) > 0) AS n_bad
               FROM judged_rows GROUP BY file_path) USING (file_path)
),
loadable_files AS (SELECT * FROM files WHERE file_path IN (SELECT file_path FROM verdicts WHERE verdict = 'ok'))
