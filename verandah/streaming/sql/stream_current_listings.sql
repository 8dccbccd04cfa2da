SELECT property_details_url, min(execution_time) AS first_seen, max(execution_time) AS last_seen,
       last(result ORDER BY execution_time, record_id) AS result,
       last(postcode ORDER BY execution_time, record_id) AS postcode,
       last(agency_name ORDER BY execution_time, record_id) AS agency_name,
       last(price ORDER BY execution_time, record_id) FILTER (price IS NOT NULL)
           AS last_known_price,
       max(execution_time) FILTER (price IS NOT NULL) AS price_seen_at
FROM ({{sightings}})
GROUP BY property_details_url
