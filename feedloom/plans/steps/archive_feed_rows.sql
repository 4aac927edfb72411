{{stacked_feeds}}
