WITH areas AS (
    SELECT 'country' AS level, NULL::INTEGER AS id_provincia, NULL::INTEGER AS id_departamento,
           NULL::INTEGER AS cod_localidad, count(*) AS cant_registros, count(DISTINCT categoria) AS n_categories,
           NULL::DOUBLE AS share_of_parent, true AS coded
    FROM stored_venues
    UNION ALL
    SELECT 'province', id_provincia, NULL, NULL, count(*), count(DISTINCT categoria),
           count(*) / sum(count(*)) OVER (), id_provincia IS NOT NULL
    FROM stored_venues GROUP BY id_provincia
    UNION ALL
    SELECT 'department', id_provincia, id_departamento, NULL, count(*), count(DISTINCT categoria),
           count(*) / sum(count(*)) OVER (PARTITION BY id_provincia),
           id_provincia IS NOT NULL AND id_departamento IS NOT NULL
    FROM stored_venues GROUP BY id_provincia, id_departamento
    UNION ALL
    SELECT 'town', id_provincia, id_departamento, cod_localidad, count(*), count(DISTINCT categoria),
           count(*) / sum(count(*)) OVER (PARTITION BY id_provincia, id_departamento),
           id_provincia IS NOT NULL AND id_departamento IS NOT NULL AND cod_localidad IS NOT NULL
    FROM stored_venues GROUP BY id_provincia, id_departamento, cod_localidad
)
SELECT * EXCLUDE (coded) FROM areas WHERE coded
