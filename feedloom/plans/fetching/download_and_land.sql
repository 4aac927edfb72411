SELECT format('{0}/{1}/{4}-{3}/{1}-{2}-{3}-{4}.csv', portal, source, day(fetched_at), month(fetched_at), year(fetched_at))
           AS file_path,
       portal, source, octet_length(body) AS n_bytes, sha256(body) AS sha256
FROM feed_manifest JOIN feed_responses USING (url)
WHERE http_status = 200 AND body IS NOT NULL
  AND portal NOT IN ('', '.', '..') AND source NOT IN ('', '.', '..') AND portal || source NOT LIKE '%/%'
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC, response_id DESC) = 1
