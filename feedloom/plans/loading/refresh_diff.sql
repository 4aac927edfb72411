WITH {{feed_rows}}
SELECT {{twelve_columns}}, count(id) AS n_stored, count(*) - count(id) AS n_incoming
FROM (SELECT {{twelve_columns}}, id FROM stored_venues UNION ALL SELECT {{twelve_columns}}, NULL FROM valid_rows)
GROUP BY ALL HAVING n_stored <> n_incoming
