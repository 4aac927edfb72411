WITH counts AS (
    SELECT source, snapshot_date, unnest(['rows', 'provincia', 'domicilio', 'telefono', 'mail', 'web']) AS metric,
           unnest([count(*), count(provincia), count(domicilio), count(telefono), count(mail), count(web)]) AS observed
    FROM venue_snapshots GROUP BY source, snapshot_date
)
SELECT *, median(observed) OVER (PARTITION BY source, metric ORDER BY snapshot_date
                                 ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline,
       coalesce(abs(observed - baseline) > baseline / 4, false) AS alert
FROM counts
