WITH spellings AS (
    SELECT id_provincia, nombre AS provincia, count(*) AS n_rows, {{folded_name}} AS folded
    FROM (SELECT id_provincia, provincia AS nombre FROM stored_venues)
    WHERE id_provincia IS NOT NULL AND nombre IS NOT NULL GROUP BY id_provincia, nombre
)
SELECT id_provincia, provincia, n_rows, first(provincia) OVER code AS standard_name,
       CASE WHEN provincia = standard_name THEN 'standard' WHEN folded = first(folded) OVER code THEN 'variant'
            ELSE 'conflict' END AS relation
FROM spellings WINDOW code AS (PARTITION BY id_provincia ORDER BY n_rows DESC, provincia)
