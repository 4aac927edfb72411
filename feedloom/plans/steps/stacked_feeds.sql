WITH {{feed_rows}}
SELECT * EXCLUDE (feed_no) FROM common_rows
