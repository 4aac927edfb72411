WITH {{feed_files}}
SELECT file_path, portal, source,
       CASE WHEN mtime = max(mtime) OVER (PARTITION BY portal, source) THEN 'newest'
            WHEN snapshot_date IS NULL THEN 'undated'
            WHEN snapshot_date >= DATE '2024-04-01' THEN 'recent'
            WHEN row_number() OVER (PARTITION BY portal, source, last_day(snapshot_date)
                                    ORDER BY snapshot_date DESC, mtime DESC, file_path DESC) = 1 THEN 'monthly'
            ELSE 'expire' END AS decision,
       n_bytes
FROM feed_files
