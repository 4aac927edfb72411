WITH {{feed_rows}}
SELECT provincia, espacio_incaa, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY provincia) AS share
FROM common_rows WHERE provincia IS NOT NULL AND espacio_incaa IS NOT NULL GROUP BY provincia, espacio_incaa
