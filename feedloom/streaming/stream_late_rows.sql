SELECT row_id, source, snapshot_date, landed_at,
       max(snapshot_date) OVER (PARTITION BY source ORDER BY epoch_us(landed_at)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_known,
       (newest_known - snapshot_date)::INTEGER AS days_behind
FROM venue_snapshots QUALIFY newest_known > snapshot_date
