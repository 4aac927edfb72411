WITH points AS (
    SELECT source, categoria, provincia, snapshot_date, snapshot_date - DATE '1970-01-01' AS x, count(*) AS y
    FROM venue_snapshots WHERE categoria IS NOT NULL AND provincia IS NOT NULL
    GROUP BY source, categoria, provincia, snapshot_date
)
SELECT source, categoria, provincia, count(*) AS n_points,
       (n_points * sum(x * y) - sum(x) * sum(y)) / (n_points * sum(x * x) - sum(x) * sum(x)) AS slope_per_day,
       max(snapshot_date) + 30 AS forecast_date,
       sum(y) / n_points + slope_per_day * (max(x) + 30 - sum(x) / n_points) AS forecast
FROM points GROUP BY source, categoria, provincia HAVING count(*) >= 3
