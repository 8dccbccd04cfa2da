{{feed_marts}} SELECT * FROM agencies
