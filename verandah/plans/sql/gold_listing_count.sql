{{feed_marts}} SELECT * FROM listing_count
