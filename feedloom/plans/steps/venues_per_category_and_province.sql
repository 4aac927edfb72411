SELECT categoria, provincia, count(*) AS cant_registros FROM stored_venues WHERE provincia IS NOT NULL GROUP BY ALL
