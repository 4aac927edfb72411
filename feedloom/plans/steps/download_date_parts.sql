SELECT response_id, day(fetched_at)::INTEGER AS day, month(fetched_at)::INTEGER AS month, year(fetched_at)::INTEGER AS year
FROM feed_responses
