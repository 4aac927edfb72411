WITH {{venue_listings}},
compared AS (
    SELECT source, cod_localidad, nombre, place,
           CASE WHEN old.row_id IS NULL THEN 'added' WHEN new.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           CASE WHEN change_kind = 'changed' THEN concat_ws(',',
               CASE WHEN old.categoria IS DISTINCT FROM new.categoria THEN 'categoria' END,
               CASE WHEN old.provincia IS DISTINCT FROM new.provincia THEN 'provincia' END,
               CASE WHEN old.domicilio IS DISTINCT FROM new.domicilio THEN 'domicilio' END,
               CASE WHEN old.cp IS DISTINCT FROM new.cp THEN 'cp' END,
               CASE WHEN old.telefono IS DISTINCT FROM new.telefono THEN 'telefono' END,
               CASE WHEN old.mail IS DISTINCT FROM new.mail THEN 'mail' END,
               CASE WHEN old.web IS DISTINCT FROM new.web THEN 'web' END,
               CASE WHEN old.pantallas IS DISTINCT FROM new.pantallas THEN 'pantallas' END,
               CASE WHEN old.butacas IS DISTINCT FROM new.butacas THEN 'butacas' END,
               CASE WHEN old.espacio_incaa IS DISTINCT FROM new.espacio_incaa THEN 'espacio_incaa' END) END AS changed_columns
    FROM listings AS new
    FULL JOIN (SELECT * REPLACE (place + 1 AS place) FROM listings) AS old USING (source, cod_localidad, nombre, place)
)
SELECT source, cod_localidad, nombre, snapshot_date, previous_date, change_kind, changed_columns
FROM compared JOIN calendar USING (source, place)
WHERE place > 1 AND changed_columns IS DISTINCT FROM ''
