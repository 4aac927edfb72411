WITH {{feed_files}},
files AS (SELECT * FROM feed_files QUALIFY mtime = max(mtime) OVER (PARTITION BY portal, source)),
{{file_rows}}
SELECT row_number() OVER (ORDER BY file_path, record_no) AS id, {{twelve_columns}},
       TIMESTAMP '2024-05-01' AS creado, file_path
FROM valid_rows JOIN loadable_files USING (file_path)
