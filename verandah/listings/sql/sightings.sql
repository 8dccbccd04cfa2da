SELECT DISTINCT * FROM ({{feed_records}}) WHERE property_details_url IS NOT NULL
