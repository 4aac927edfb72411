WITH files AS (
    SELECT DISTINCT response_id || source AS file_path, response_id, url, fetched_at, source, body
    FROM feed_responses JOIN feed_manifest USING (url)
    WHERE http_status = 200 AND body IS NOT NULL AND source IN ('museos', 'cines', 'bibliotecas')
),
{{file_rows}},
quoting AS (SELECT file_path, bool_or(broken) AS broken FROM all_fields GROUP BY file_path)
SELECT response_id, url, fetched_at, source,
       verdict || ': ' || coalesce(missing_headers, n_invalid::VARCHAR,
           CASE WHEN text IS NULL THEN 'not_utf8' WHEN broken THEN 'bad_quoting'
                WHEN broken IS NULL THEN 'no_header' ELSE 'long_record' END) AS reason
FROM files JOIN verdicts USING (file_path, source) JOIN texts USING (file_path) LEFT JOIN quoting USING (file_path)
WHERE verdict <> 'ok'
