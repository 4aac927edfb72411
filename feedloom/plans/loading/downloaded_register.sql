-- All rows of the three tables after a refresh from the manifest.
WITH {{current_answers}},
files AS ({{landed_entries}}),
{{file_rows}},
venues AS (SELECT * FROM valid_rows JOIN loadable_files USING (file_path))
SELECT 'espacios_culturales' AS tabla, row_number() OVER (ORDER BY ordinal, record_no) AS id, {{twelve_columns}},
       TIMESTAMP '2024-05-01' AS creado
FROM venues
UNION ALL BY NAME
SELECT 'cines' AS tabla, provincia, {{cinema_measures}}
FROM venues WHERE source = 'cines' AND provincia IS NOT NULL GROUP BY provincia
UNION ALL BY NAME
SELECT 'indicadores' AS tabla, descripcion, cant_registros FROM ({{indicator_counts}})
