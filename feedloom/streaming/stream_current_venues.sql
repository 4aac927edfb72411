SELECT source, cod_localidad, nombre, row_id, categoria, provincia, domicilio, telefono, mail, web, pantallas, butacas,
       min(snapshot_date) OVER (PARTITION BY source, cod_localidad, nombre) AS first_seen, snapshot_date AS last_seen,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY source) AS listed
FROM venue_snapshots
QUALIFY cod_localidad IS NOT NULL AND nombre IS NOT NULL
    AND row_number() OVER (PARTITION BY source, cod_localidad, nombre ORDER BY snapshot_date DESC, row_id DESC) = 1
