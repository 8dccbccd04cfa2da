SELECT property_details_url, min(execution_time) AS first_seen, max(execution_time) AS last_seen,
       first(result ORDER BY execution_time, record_id) AS first_result,
       last(result ORDER BY execution_time, record_id) AS last_result,
       count(*) AS sightings, count(DISTINCT week_start) AS weeks_seen,
       first(price ORDER BY execution_time, record_id) FILTER (price IS NOT NULL) AS first_price,
       last(price ORDER BY execution_time, record_id) FILTER (price IS NOT NULL) AS last_price,
       min(execution_time) FILTER (sold) AS sold_at
FROM ({{sightings}})
GROUP BY property_details_url
