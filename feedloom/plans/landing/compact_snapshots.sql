WITH {{feed_files}},
files AS (FROM dated_files),
{{file_rows}}
SELECT file_path, record_no, portal, source, snapshot_date, common_rows.* EXCLUDE (file_path, record_no)
FROM common_rows JOIN files USING (file_path)
