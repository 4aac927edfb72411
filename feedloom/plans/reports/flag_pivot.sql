WITH {{feed_rows}}
SELECT provincia, {{flag_columns}}, count(*) FILTER (espacio_incaa NOT IN ('Si', 'SI', 'si', 'No', 'NO')) AS n_other
FROM common_rows WHERE provincia IS NOT NULL AND espacio_incaa IS NOT NULL GROUP BY provincia
