SELECT column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% '))
           AS padded_count,
       count(DISTINCT value) AS distinct_count,
       count(DISTINCT lower(trim(value, ' '))) AS folded_count,
       max(length(value))::INTEGER AS max_length
FROM listing_feed
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    city, property_details_url, result, property_type, unit_number, street_number, street_name,
    street_type, suburb, state, postcode, agency_id, agency_name, agency_profile_page_url, agent))
GROUP BY column_name
