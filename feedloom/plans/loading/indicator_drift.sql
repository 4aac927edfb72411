WITH {{feed_rows}},
old AS (WITH venues AS (FROM stored_venues) {{indicator_counts}}),
new AS (WITH venues AS (FROM valid_rows) {{indicator_counts}})
SELECT coalesce(old.categoria, new.categoria) AS categoria, coalesce(old.provincia, new.provincia) AS provincia,
       coalesce(old.cant_registros, 0) AS n_stored, coalesce(new.cant_registros, 0) AS n_incoming,
       (n_incoming - n_stored) / nullif(n_stored, 0) AS relative_change,
       abs(n_incoming - n_stored) >= 5 AND 5 * abs(n_incoming - n_stored) > n_stored AS alert
FROM old FULL JOIN new ON old.categoria = new.categoria AND old.provincia IS NOT DISTINCT FROM new.provincia
