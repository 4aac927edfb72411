WITH venues AS (FROM stored_venues)
SELECT descripcion, cant_registros FROM ({{indicator_counts}})
