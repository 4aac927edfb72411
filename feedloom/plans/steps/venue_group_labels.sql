SELECT id, categoria || coalesce(', ' || provincia, '') AS label FROM stored_venues
