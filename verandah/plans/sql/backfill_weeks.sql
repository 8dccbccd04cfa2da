SELECT property_details_url, result, week_start, false AS rebuilt,
       record_id, execution_time, postcode, price, agency_id
FROM ({{stored_listings}})
WHERE week_start NOT BETWEEN '2023-01-02' AND '2023-03-27'
UNION ALL
SELECT property_details_url, result, week_start, true,
       record_id, execution_time, postcode, price, agency_number
FROM ({{weekly_history}})
WHERE week_start BETWEEN '2023-01-02' AND '2023-03-27'
