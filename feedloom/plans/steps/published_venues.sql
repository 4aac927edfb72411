SELECT * FROM stored_venues
