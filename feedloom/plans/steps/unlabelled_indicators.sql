WITH venues AS (FROM stored_venues)
SELECT categoria, provincia, cant_registros FROM ({{indicator_counts}})
