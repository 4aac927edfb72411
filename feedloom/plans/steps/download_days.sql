SELECT response_id, strftime(fetched_at, '%d-%m-%Y') AS day_label FROM feed_responses
