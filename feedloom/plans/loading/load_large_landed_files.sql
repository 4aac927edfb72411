WITH files AS (
    SELECT file_path, split_part(file_path, '/', 2) AS source, unhex(string_agg(hex(content), '' ORDER BY block_id)) AS body
    FROM large_file_blocks
    WHERE regexp_matches(file_path, '^[^/]*/(museos|cines|bibliotecas)/')
    GROUP BY file_path
),
{{file_rows}}
SELECT file_path, record_no, 'ok' AS verdict, row_number() OVER (ORDER BY file_path, record_no) AS id,
       {{twelve_columns}}, TIMESTAMP '2024-05-01' AS creado
FROM valid_rows JOIN loadable_files USING (file_path)
UNION ALL BY NAME
SELECT file_path, verdict FROM verdicts WHERE verdict <> 'ok'
