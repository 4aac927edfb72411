WITH venues AS (FROM stored_venues)
SELECT row_number() OVER (ORDER BY provincia IS NOT NULL, categoria, provincia) AS line_no,
       categoria, provincia, descripcion, cant_registros
FROM ({{indicator_counts}})
