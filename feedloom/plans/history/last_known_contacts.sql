SELECT source, cod_localidad, nombre, max(snapshot_date) AS last_seen,
       last(telefono ORDER BY snapshot_date, row_id) FILTER (telefono IS NOT NULL) AS telefono,
       max(snapshot_date) FILTER (telefono IS NOT NULL) AS telefono_date,
       last(mail ORDER BY snapshot_date, row_id) FILTER (mail IS NOT NULL) AS mail,
       max(snapshot_date) FILTER (mail IS NOT NULL) AS mail_date,
       last(web ORDER BY snapshot_date, row_id) FILTER (web IS NOT NULL) AS web,
       max(snapshot_date) FILTER (web IS NOT NULL) AS web_date
FROM venue_snapshots WHERE cod_localidad IS NOT NULL AND nombre IS NOT NULL GROUP BY source, cod_localidad, nombre
