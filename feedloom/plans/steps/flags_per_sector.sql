WITH {{feed_rows}}
SELECT sector, espacio_incaa, count(*) AS n_rows
FROM common_rows WHERE sector IS NOT NULL AND espacio_incaa IS NOT NULL GROUP BY sector, espacio_incaa
