WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH)))
        AS month_end
    FROM venue_snapshots
),
standing AS (
    SELECT month_end, source, max(snapshot_date) AS snapshot_date
    FROM months JOIN venue_snapshots ON snapshot_date <= month_end GROUP BY month_end, source
),
contributed AS (SELECT * FROM standing JOIN venue_snapshots USING (source, snapshot_date) WHERE categoria IS NOT NULL)
SELECT month_end, categoria, NULL AS provincia, count(*) AS cant_registros FROM contributed GROUP BY month_end, categoria
UNION ALL
SELECT month_end, categoria, provincia, count(*) FROM contributed WHERE provincia IS NOT NULL GROUP BY ALL
