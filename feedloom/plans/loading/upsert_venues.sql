WITH {{feed_rows}},
winners AS (
    SELECT * FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY categoria, cod_localidad, nombre ORDER BY feed_no DESC, row_no DESC) = 1
),
pairs AS (
    SELECT id, creado, feed_no, row_no, old, new
    FROM (SELECT *, struct_pack({{twelve_columns}}) AS old FROM stored_venues) AS s
    FULL JOIN (SELECT *, struct_pack({{twelve_columns}}) AS new FROM winners) AS w
      ON s.categoria = w.categoria AND s.nombre = w.nombre AND s.cod_localidad IS NOT DISTINCT FROM w.cod_localidad
)
SELECT id, unnest(coalesce(new, old)), creado,
       CASE WHEN new IS NULL THEN 'absent' WHEN new IS NOT DISTINCT FROM old THEN 'unchanged' ELSE 'updated' END AS action
FROM pairs WHERE id IS NOT NULL
UNION ALL
SELECT row_number() OVER (ORDER BY feed_no, row_no) + (SELECT coalesce(max(id), 0) FROM stored_venues),
       unnest(new), TIMESTAMP '2024-05-01', 'inserted'
FROM pairs WHERE id IS NULL
