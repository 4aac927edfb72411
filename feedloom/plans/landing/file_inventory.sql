WITH {{feed_files}}
SELECT file_path, portal, source, file_name, n_bytes, modified_at, snapshot_date,
       max(modified_at) OVER (PARTITION BY portal, source) AS newest_at
FROM feed_files
