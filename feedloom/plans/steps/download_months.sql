SELECT response_id, {{spanish_months}}[month(fetched_at)] || strftime(fetched_at, '-%Y') AS month_label FROM feed_responses
