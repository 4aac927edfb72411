WITH {{feed_rows}},
coded AS (SELECT source, cod_localidad, floor(cod_localidad / 1000)::INTEGER AS department, pantallas
          FROM typed_rows WHERE cod_localidad IS NOT NULL),
screens AS (SELECT department, coalesce(sum(pantallas), 0)::BIGINT AS department_screens FROM coded GROUP BY department)
SELECT cod_localidad, department AS id_departamento, count(*) FILTER (source = 'museos') AS n_museos,
       count(*) FILTER (source = 'bibliotecas') AS n_bibliotecas, department_screens
FROM coded JOIN screens USING (department)
GROUP BY cod_localidad, department, department_screens
HAVING NOT bool_or(source = 'cines')
