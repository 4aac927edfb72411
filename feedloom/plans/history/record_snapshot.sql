WITH {{feed_rows}}
SELECT source, snapshot_date, count(*) AS n_rows, count(DISTINCT nombre) AS n_names, count(telefono) AS n_phones,
       coalesce(sum(butacas), 0)::BIGINT AS cant_butacas
FROM (SELECT source, snapshot_date, nombre, telefono, butacas FROM venue_snapshots
      WHERE NOT (source IN ('museos', 'cines', 'bibliotecas') AND snapshot_date = DATE '2024-05-01')
      UNION ALL
      SELECT source, DATE '2024-05-01', nombre, telefono, butacas FROM valid_rows)
GROUP BY source, snapshot_date
