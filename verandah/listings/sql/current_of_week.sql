-- Keeps the current sighting of each URL, result and week among the rows with a postcode.
WHERE postcode IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY property_details_url, result, week_start
    ORDER BY execution_time DESC NULLS LAST, record_id DESC NULLS LAST) = 1
