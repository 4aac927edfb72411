WITH names AS (SELECT cod_localidad, {{folded_name}} AS name, count(*) AS n FROM stored_venues GROUP BY ALL)
SELECT cod_localidad, a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name)::INTEGER AS distance,
       a.n AS n_a, b.n AS n_b
FROM names AS a JOIN names AS b USING (cod_localidad)
WHERE a.name <> '' AND a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2 AND distance <= 2
