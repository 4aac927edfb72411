WITH {{feed_rows}}
SELECT 'source' AS grain, source, NULL AS fuente, count(*) AS cant_registros FROM common_rows GROUP BY source
UNION ALL
SELECT 'fuente', NULL, fuente, count(*) FROM common_rows WHERE fuente IS NOT NULL GROUP BY fuente
UNION ALL
SELECT 'source_fuente', source, fuente, count(*) FROM common_rows WHERE fuente IS NOT NULL GROUP BY source, fuente
