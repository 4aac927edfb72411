SELECT split_part(substr(url, strpos(url, '://') + 3), '/', 1) AS host,
       (fetched_at::DATE - days_back)::TIMESTAMP AS window_start, count(*) AS n_responses,
       count(*) FILTER (NOT success) AS n_failed, coalesce(sum(octet_length(body)) FILTER (success), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT *, coalesce(http_status = 200 AND body IS NOT NULL, false) AS success,
             unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back
      FROM feed_responses WHERE url LIKE '%://%')
GROUP BY host, window_start
