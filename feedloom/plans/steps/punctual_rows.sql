SELECT row_id, source, snapshot_date, landed_at FROM venue_snapshots WHERE landed_at::DATE = snapshot_date
