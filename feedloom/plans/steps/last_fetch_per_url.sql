SELECT url, max(fetched_at) AS last_fetched_at FROM feed_responses GROUP BY url
