WITH {{feed_files}}
SELECT format('{0}/{1}/{2}-{3}/{1}-{4}.csv', portal, source, {{spanish_months}}[month(snapshot_date)],
              strftime(snapshot_date, '%Y'), strftime(snapshot_date, '%d-%m-%Y')) AS new_path,
       file_path AS old_path, snapshot_date, count(*) OVER (PARTITION BY new_path) AS n_candidates, sha256(body) AS sha256
FROM dated_files
QUALIFY row_number() OVER (PARTITION BY new_path ORDER BY mtime DESC, file_path DESC) = 1
