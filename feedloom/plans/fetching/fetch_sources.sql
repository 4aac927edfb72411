WITH {{current_answers}}
SELECT ordinal, portal, source,
       CASE WHEN response_id IS NULL THEN 'unreachable' WHEN http_status IS NULL THEN 'timeout'
            WHEN success THEN 'ok' ELSE 'http_error' END AS outcome,
       http_status,
       CASE WHEN success THEN octet_length(body) END AS n_bytes,
       CASE WHEN success THEN sha256(body) END AS sha256
FROM feed_manifest LEFT JOIN current_answers USING (url)
