SELECT * FROM venue_snapshots QUALIFY rank() OVER (PARTITION BY source ORDER BY snapshot_date DESC) = 1
