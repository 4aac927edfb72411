WITH {{feed_files}},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY portal, source ORDER BY snapshot_date, mtime, file_path) AS place,
           place - row_number() OVER (PARTITION BY portal, source, body ORDER BY snapshot_date, mtime, file_path) AS run
    FROM dated_files
)
SELECT arg_min(file_path, place) AS first_path, portal, source, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, count(*) AS n_files, (count(*) - 1) * octet_length(body) AS redundant_bytes
FROM numbered GROUP BY portal, source, body, run HAVING count(*) > 1
