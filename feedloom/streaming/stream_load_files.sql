WITH {{feed_files}},
files AS (FROM dated_files),
{{file_rows}}
SELECT file_path, record_no, source, snapshot_date, {{twelve_columns}}
FROM valid_rows JOIN loadable_files USING (file_path)
