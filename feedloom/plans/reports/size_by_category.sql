WITH {{feed_rows}}
SELECT categoria, count(*) AS cant_registros FROM common_rows WHERE categoria IS NOT NULL GROUP BY categoria
