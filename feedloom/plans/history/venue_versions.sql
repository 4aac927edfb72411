WITH {{venue_listings}},
stretches AS (
    SELECT source, cod_localidad, nombre, min(snapshot_date) AS valid_from, last(next_date ORDER BY place) AS valid_to,
           domicilio, telefono, mail, web, pantallas, butacas
    FROM (SELECT *, place - row_number() OVER (
                     PARTITION BY source, cod_localidad, nombre, domicilio, telefono, mail, web, pantallas, butacas
                     ORDER BY place) AS stretch
          FROM listings)
    GROUP BY source, cod_localidad, nombre, domicilio, telefono, mail, web, pantallas, butacas, stretch
)
SELECT source, cod_localidad, nombre,
       (row_number() OVER (PARTITION BY source, cod_localidad, nombre ORDER BY valid_from))::INTEGER AS version_no,
       * EXCLUDE (source, cod_localidad, nombre)
FROM stretches
