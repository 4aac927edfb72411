WITH {{feed_rows}}
SELECT {{twelve_columns}} FROM valid_rows
