WITH {{feed_rows}}
SELECT provincia, {{cinema_measures}}
FROM typed_rows WHERE source = 'cines' AND provincia IS NOT NULL GROUP BY provincia
