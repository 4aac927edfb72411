WITH {{feed_rows}}
SELECT row_number() OVER (ORDER BY feed_no, row_no) AS id, source, row_no FROM valid_rows
