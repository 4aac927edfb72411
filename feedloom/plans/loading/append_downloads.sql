WITH {{current_answers}},
files AS ({{landed_entries}}),
{{file_rows}}
SELECT * FROM stored_venues
UNION ALL BY NAME
SELECT row_number() OVER (ORDER BY ordinal, record_no) + (SELECT coalesce(max(id), 0) FROM stored_venues) AS id,
       {{twelve_columns}}, TIMESTAMP '2024-05-01' AS creado, file_path, record_no
FROM valid_rows JOIN loadable_files USING (file_path)
