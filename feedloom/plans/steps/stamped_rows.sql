WITH {{feed_rows}}
SELECT source, row_no, nombre, TIMESTAMP '2024-05-01' AS creado FROM common_rows
