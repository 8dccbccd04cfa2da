SELECT record_id, city, execution_time, property_details_url
FROM listing_feed
WHERE trim(city, ' ') NOT IN ('Sydney', 'Melbourne', 'Adelaide')
