WITH {{feed_files}},
files AS (FROM feed_files),
{{file_rows}}
SELECT * FROM verdicts
