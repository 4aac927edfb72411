WITH {{current_answers}},
files AS ({{landed_entries}}),
{{file_rows}},
venues AS (SELECT * FROM valid_rows JOIN loadable_files USING (file_path))
SELECT 'indicadores' AS tabla, descripcion, cant_registros FROM ({{indicator_counts}})
UNION ALL BY NAME
SELECT 'cines' AS tabla, provincia AS descripcion, {{cinema_measures}}
FROM venues WHERE source = 'cines' AND provincia IS NOT NULL GROUP BY provincia
UNION ALL BY NAME
SELECT 'espacios_culturales' AS tabla, count(*) AS cant_registros FROM venues
