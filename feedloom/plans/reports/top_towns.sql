SELECT categoria, provincia, cod_localidad, count(*) AS cant_registros,
       (rank() OVER (PARTITION BY categoria, provincia ORDER BY count(*) DESC))::INTEGER AS town_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY categoria, provincia) AS share
FROM stored_venues WHERE provincia IS NOT NULL AND cod_localidad IS NOT NULL
GROUP BY categoria, provincia, cod_localidad
QUALIFY town_rank <= 3
