SELECT row_id, source, snapshot_date, max(snapshot_date) OVER (PARTITION BY source) AS newest_date FROM venue_snapshots
