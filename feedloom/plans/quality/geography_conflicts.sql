WITH cells AS (
    SELECT id, cod_localidad, unnest(['id_provincia', 'id_departamento', 'provincia', 'localidad']) AS column_name,
           unnest([id_provincia::VARCHAR, id_departamento::VARCHAR, provincia, localidad]) AS found_value
    FROM stored_venues WHERE cod_localidad IS NOT NULL
),
majorities AS (
    SELECT cod_localidad, column_name, found_value AS expected_value, count(*) AS n_expected
    FROM cells WHERE found_value IS NOT NULL GROUP BY cod_localidad, column_name, found_value
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY cod_localidad, column_name)
)
SELECT id, column_name, cod_localidad, found_value, expected_value, n_expected
FROM cells JOIN majorities USING (cod_localidad, column_name) WHERE found_value <> expected_value
