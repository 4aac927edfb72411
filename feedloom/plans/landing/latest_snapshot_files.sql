WITH {{feed_files}}
SELECT file_path, portal, source, modified_at, count(*) OVER (PARTITION BY portal, source) AS n_candidates,
       count(*) OVER (PARTITION BY portal, source, mtime) AS n_tied
FROM feed_files QUALIFY mtime = max(mtime) OVER (PARTITION BY portal, source)
