WITH venues AS ({{unified_venues}})
SELECT 'espacios_culturales' AS tabla, * FROM venues
UNION ALL BY NAME
SELECT 'cines' AS tabla, * FROM ({{cinema_summary}})
UNION ALL BY NAME
SELECT 'indicadores' AS tabla, descripcion, cant_registros FROM ({{indicator_counts}})
