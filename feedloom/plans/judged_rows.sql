-- From common_rows, defines typed_rows (all rows, with integers), judged_rows and valid_rows (conformed).
integer_rows AS (
    SELECT * REPLACE (cod_area || '-' || telefono AS telefono),
           CASE WHEN regexp_full_match(COLUMNS('^(cod_localidad|id_.*|pantallas|butacas)$'), ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN TRY_CAST(TRY_CAST(trim(COLUMNS('^(cod_localidad|id_.*|pantallas|butacas)$')) AS DECIMAL(38, 0)) AS INTEGER)
           END AS "\1_value"
    FROM common_rows
),
judged_rows AS (
    SELECT *, list_filter(
        list_transform(
            [('categoria', categoria), ('nombre', nombre)],
            lambda c: CASE WHEN c[2] IS NULL THEN (c[1], 'required', c[2]) END)
        || list_transform(
            [('categoria', categoria), ('provincia', provincia), ('localidad', localidad), ('nombre', nombre),
             ('domicilio', domicilio), ('cp', cp), ('telefono', telefono), ('mail', mail), ('web', web)],
            lambda c: CASE WHEN regexp_matches(substr(c[2], 201), '[^ ]') THEN (c[1], 'too_long', c[2]) END)
        || list_transform(
            [('cod_localidad', cod_localidad, cod_localidad_value), ('id_provincia', id_provincia, id_provincia_value),
             ('id_departamento', id_departamento, id_departamento_value),
             ('pantallas', pantallas, pantallas_value), ('butacas', butacas, butacas_value)],
            lambda c: CASE WHEN c[2] IS NOT NULL AND c[3] IS NULL THEN (c[1], 'not_integer', c[2]) END),
        lambda violation: violation IS NOT NULL) AS violations
    FROM integer_rows
),
typed_rows AS (
    SELECT * REPLACE (cod_localidad_value AS cod_localidad, id_provincia_value AS id_provincia,
                      id_departamento_value AS id_departamento, pantallas_value AS pantallas, butacas_value AS butacas)
    FROM judged_rows
),
valid_rows AS (
    SELECT * REPLACE (left(categoria, 200) AS categoria, left(provincia, 200) AS provincia,
                      left(localidad, 200) AS localidad, left(nombre, 200) AS nombre, left(domicilio, 200) AS domicilio,
                      left(cp, 200) AS cp, left(telefono, 200) AS telefono, left(mail, 200) AS mail, left(web, 200) AS web)
    FROM typed_rows
    WHERE len(violations) = 0
)
