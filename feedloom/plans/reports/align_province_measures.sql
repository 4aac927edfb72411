WITH {{feed_rows}}
SELECT provincia,
       nullif(count(*) FILTER (source = 'museos'), 0) AS n_museos,
       nullif(count(*) FILTER (source = 'cines'), 0) AS n_cines,
       nullif(count(*) FILTER (source = 'bibliotecas'), 0) AS n_bibliotecas,
       (sum(coalesce(pantallas, 0)) FILTER (source = 'cines'))::BIGINT AS cant_pantallas,
       (sum(coalesce(butacas, 0)) FILTER (source = 'cines'))::BIGINT AS cant_butacas
FROM typed_rows WHERE provincia IS NOT NULL GROUP BY provincia
