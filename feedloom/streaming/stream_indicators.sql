SELECT snapshot_date, categoria, provincia,
       regexp_replace(concat_ws(', ', categoria, provincia), '[''()]', '', 'g') AS descripcion, count(*) AS cant_registros
FROM (SELECT snapshot_date, categoria, NULL AS provincia FROM venue_snapshots
      UNION ALL
      SELECT snapshot_date, categoria, provincia FROM venue_snapshots WHERE provincia IS NOT NULL)
WHERE categoria IS NOT NULL GROUP BY snapshot_date, categoria, provincia
