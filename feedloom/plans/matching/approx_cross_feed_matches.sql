WITH {{feed_rows}},
entries AS (
    SELECT *, list_distinct(list_transform(range(1, length(name) - 1), lambda i: name[i:i + 2])) AS grams
    FROM (SELECT DISTINCT source, cod_localidad, {{folded_name}} AS name FROM valid_rows)
    WHERE length(name) >= 3
)
SELECT cod_localidad, a.source AS source_a, a.name AS name_a, b.source AS source_b, b.name AS name_b,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM entries AS a JOIN entries AS b USING (cod_localidad)
WHERE a.source < b.source AND similarity >= 0.75
