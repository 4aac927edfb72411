WITH attempts AS (
    SELECT *, count(*) FILTER (success) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS successes,
           lead(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS next_at
    FROM (SELECT DISTINCT response_id, url, fetched_at, http_status,
                 coalesce(http_status = 200 AND body IS NOT NULL, false) AS success
          FROM feed_responses)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, url, min(fetched_at) AS started_at,
       count(*) AS n_failures, count(*) - count(http_status) AS n_timeouts,
       last(next_at ORDER BY fetched_at, response_id) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS seconds_down
FROM attempts WHERE NOT success GROUP BY url, successes
