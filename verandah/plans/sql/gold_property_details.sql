{{feed_marts}} SELECT * FROM property_details
