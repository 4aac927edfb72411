-- Defines current_answers: each url's latest response.
current_answers AS (
    SELECT *, coalesce(http_status = 200 AND body IS NOT NULL, false) AS success FROM feed_responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
)
