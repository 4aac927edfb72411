SELECT categoria, count(*) AS cant_registros, min(id) AS first_id, max(id) AS last_id
FROM ({{unified_venues}}) GROUP BY categoria
