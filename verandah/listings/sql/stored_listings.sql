SELECT *,
       property_details_url || '_' || result AS identifier,
       date_trunc('week', execution_time)::DATE AS week_start
FROM listing_store
