WITH {{feed_files}},
files AS (FROM dated_files WHERE source = 'cines'),
{{file_rows}},
months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH)))
        AS month_end
    FROM loadable_files
),
standing AS (
    SELECT month_end, portal, file_path FROM months JOIN loadable_files ON snapshot_date <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, portal ORDER BY snapshot_date DESC, mtime DESC, file_path DESC) = 1
)
SELECT month_end, provincia, {{cinema_measures}}, count(DISTINCT portal) AS n_portals
FROM standing JOIN typed_rows USING (file_path) WHERE provincia IS NOT NULL GROUP BY month_end, provincia
