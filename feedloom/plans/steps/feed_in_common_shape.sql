WITH {{feed_rows}}
SELECT * EXCLUDE (source, feed_no) FROM named_rows WHERE source = 'cines'
