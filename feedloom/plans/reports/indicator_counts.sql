-- From venues, gives the counts of both grains.
SELECT *, regexp_replace(concat_ws(', ', categoria, provincia), '[''()]', '', 'g') AS descripcion
FROM (SELECT categoria, NULL AS provincia, count(*) AS cant_registros FROM venues GROUP BY categoria
      UNION ALL
      SELECT categoria, provincia, count(*) FROM venues WHERE provincia IS NOT NULL GROUP BY categoria, provincia)
