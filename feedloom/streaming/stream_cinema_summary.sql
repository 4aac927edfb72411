WITH files AS (
    SELECT DISTINCT response_id AS file_path, 'cines' AS source, body, url, fetched_at FROM feed_responses
    WHERE http_status = 200 AND body IS NOT NULL AND url IN (SELECT url FROM feed_manifest WHERE source = 'cines')
),
{{file_rows}},
newest AS (SELECT file_path FROM loadable_files
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, file_path DESC) = 1)
SELECT provincia, {{cinema_measures}}
FROM newest JOIN typed_rows USING (file_path) WHERE provincia IS NOT NULL GROUP BY provincia
