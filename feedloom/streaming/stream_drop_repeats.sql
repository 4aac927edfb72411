SELECT DISTINCT * EXCLUDE (row_id, landed_at) FROM venue_snapshots
