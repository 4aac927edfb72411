WITH {{feed_files}},
files AS (FROM dated_files),
{{file_rows}},
listed AS (SELECT DISTINCT portal, source, true AS is_listed FROM feed_manifest
           WHERE source IN ('museos', 'cines', 'bibliotecas')),
landed AS (SELECT portal, source, count(*) AS n FROM feed_files GROUP BY portal, source),
good AS (SELECT portal, source, file_path, snapshot_date FROM loadable_files
         QUALIFY row_number() OVER (PARTITION BY portal, source ORDER BY snapshot_date DESC, mtime DESC, file_path DESC) = 1)
SELECT portal, source, coalesce(n, 0) AS n_files, file_path AS last_good_path,
       (DATE '2024-05-01' - snapshot_date)::INTEGER AS age_days,
       CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN n_files = 0 THEN 'never_landed'
            WHEN file_path IS NULL THEN 'unusable' WHEN age_days > 30 THEN 'stale' ELSE 'fresh' END AS status
FROM listed FULL JOIN landed USING (portal, source) LEFT JOIN good USING (portal, source)
