SELECT categoria, count(*) AS cant_registros FROM stored_venues GROUP BY categoria
