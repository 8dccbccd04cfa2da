SELECT property_details_url, result, week_start, record_id, execution_time, postcode, price,
       count(*) OVER (PARTITION BY property_details_url, result, week_start) - 1 AS removed_rows
FROM ({{stored_listings}})
{{current_of_week}}
