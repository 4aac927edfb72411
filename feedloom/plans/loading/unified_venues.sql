WITH {{feed_rows}}
SELECT row_number() OVER (ORDER BY feed_no, row_no) AS id, {{twelve_columns}}, TIMESTAMP '2024-05-01' AS creado
FROM valid_rows
