-- Defines common_rows from the three feed tables, and all that judged_rows defines.
named_rows AS (
    SELECT 'museos' AS source, 0 AS feed_no, row_no, cod_loc AS cod_localidad, idprovincia AS id_provincia,
           iddepartamento AS id_departamento, categoria, provincia, localidad, nombre, direccion AS domicilio, cp,
           cod_area, telefono, mail, web, NULL AS pantallas, NULL AS butacas, NULL AS espacio_incaa,
           fuente, NULL AS sector, observaciones
    FROM feed_museos
    UNION ALL
    SELECT 'cines', 1, row_no, cod_localidad, id_provincia, id_departamento, categoria, provincia, localidad, nombre,
           direccion, cp, NULL, NULL, NULL, web, pantallas, butacas, espacio_incaa, fuente, sector, NULL
    FROM feed_cines
    UNION ALL
    SELECT 'bibliotecas', 2, row_no, cod_localidad, id_provincia, id_departamento, categoria, provincia, localidad,
           nombre, domicilio, cp, cod_tel, telefono, mail, web, NULL, NULL, NULL, fuente, NULL, observaciones
    FROM feed_bibliotecas
),
common_rows AS (
    SELECT source, feed_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (source, feed_no, row_no)) NOT IN {{missing_tokens}}
                THEN COLUMNS(* EXCLUDE (source, feed_no, row_no)) END
    FROM named_rows
),
{{judged_rows}}
