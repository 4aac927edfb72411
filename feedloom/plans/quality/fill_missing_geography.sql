WITH counted AS (
    SELECT *, count(cod_localidad) OVER (PARTITION BY provincia, localidad, cod_localidad) AS n_code,
           count(id_provincia) OVER (PARTITION BY cod_localidad, id_provincia) AS n_province_code,
           count(id_departamento) OVER (PARTITION BY cod_localidad, id_departamento) AS n_department,
           count(provincia) OVER (PARTITION BY cod_localidad, provincia) AS n_province,
           count(localidad) OVER (PARTITION BY cod_localidad, localidad) AS n_town
    FROM stored_venues
),
codes AS (SELECT provincia, localidad, first(cod_localidad ORDER BY n_code DESC, cod_localidad) AS code
          FROM counted GROUP BY provincia, localidad),
towns AS (
    SELECT cod_localidad AS town_code,
           first(id_provincia ORDER BY n_province_code DESC, id_provincia) AS province_code,
           first(id_departamento ORDER BY n_department DESC, id_departamento) AS department,
           first(provincia ORDER BY n_province DESC, provincia) AS province,
           first(localidad ORDER BY n_town DESC, localidad) AS town
    FROM counted GROUP BY cod_localidad
)
SELECT id, coalesce(cod_localidad, code) AS cod_localidad, coalesce(id_provincia, province_code) AS id_provincia,
       coalesce(id_departamento, department) AS id_departamento, coalesce(provincia, province) AS provincia,
       coalesce(localidad, town) AS localidad,
       (v.cod_localidad IS NULL AND code IS NOT NULL)::INTEGER
           + (v.id_provincia IS NULL AND province_code IS NOT NULL)::INTEGER
           + (v.id_departamento IS NULL AND department IS NOT NULL)::INTEGER
           + (v.provincia IS NULL AND province IS NOT NULL)::INTEGER
           + (v.localidad IS NULL AND town IS NOT NULL)::INTEGER AS n_filled
FROM stored_venues AS v
LEFT JOIN codes USING (provincia, localidad)
LEFT JOIN towns ON town_code = coalesce(v.cod_localidad, code)
