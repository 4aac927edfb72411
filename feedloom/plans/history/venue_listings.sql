-- Defines calendar (the snapshots of each source, numbered) and listings (one row per venue and snapshot).
calendar AS (
    SELECT *, row_number() OVER days AS place, lag(snapshot_date) OVER days AS previous_date,
           lead(snapshot_date) OVER days AS next_date
    FROM (SELECT DISTINCT source, snapshot_date FROM venue_snapshots)
    WINDOW days AS (PARTITION BY source ORDER BY snapshot_date)
),
listings AS (
    SELECT * FROM venue_snapshots JOIN calendar USING (source, snapshot_date)
    WHERE cod_localidad IS NOT NULL AND nombre IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY source, cod_localidad, nombre, snapshot_date)
)
