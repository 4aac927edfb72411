WITH {{feed_rows}}
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(provincia) = 0 THEN 'provincia' END,
                                      CASE WHEN grouping(sector) = 0 THEN 'sector' END,
                                      CASE WHEN grouping(fuente) = 0 THEN 'fuente' END), ''), 'total') AS grain,
       provincia, sector, fuente, count(*) AS n_cines, {{cinema_measures}}
FROM typed_rows WHERE source = 'cines'
GROUP BY CUBE (provincia, sector, fuente)
HAVING count(*) > 0 AND (grouping(provincia) = 1 OR provincia IS NOT NULL)
   AND (grouping(sector) = 1 OR sector IS NOT NULL) AND (grouping(fuente) = 1 OR fuente IS NOT NULL)
