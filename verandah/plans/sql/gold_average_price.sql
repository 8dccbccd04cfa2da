{{feed_marts}} SELECT * FROM average_price
