SELECT id, translate(categoria, '''()', '') AS categoria, translate(provincia, '''()', '') AS provincia FROM stored_venues
