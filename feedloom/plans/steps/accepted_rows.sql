WITH {{feed_rows}}
SELECT source, row_no, {{twelve_columns}}, pantallas, butacas FROM valid_rows
