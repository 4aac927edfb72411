WITH {{feed_rows}}
SELECT sector, {{flag_columns}}
FROM common_rows WHERE sector IS NOT NULL AND espacio_incaa IS NOT NULL GROUP BY sector
