-- The six marts as common table expressions over the tables `history` and `census`.
listing_count AS (
    SELECT upper(h.state) AS state, postcode, count(*) AS listing_count
    FROM history h
    GROUP BY h.state, postcode
), agencies AS (
    SELECT agency_name, agency_profile_page_url, upper(h.state) AS state,
           count(property_details_url || result) AS property_count
    FROM history h
    WHERE agency_name IS NOT NULL
    GROUP BY agency_name, agency_profile_page_url, h.state
), status_results AS (
    SELECT upper(h.state) AS state, postcode, suburb, result,
           count(property_details_url || result) AS count
    FROM history h
    GROUP BY h.state, postcode, suburb, result
), average_price AS (
    SELECT upper(h.state) AS state, suburb, property_type,
           round(avg(price)) AS average_price, count(*) AS count
    FROM ({{priced_results}}) h
    GROUP BY h.state, suburb, property_type
), property_performance AS (
    SELECT upper(h.state) AS state, property_type, bedrooms, round(avg(price)) AS average_price,
           round(stddev_samp(price)) AS std_price, count(*) AS count
    FROM ({{priced_results}}) h
    GROUP BY h.state, property_type, bedrooms
), property_details AS (
    SELECT id AS property_id, property_type, bedrooms AS bedroom, bathrooms AS bathroom, carspaces,
           street_number, unit_number, street_type, suburb, city, postcode, upper(h.state) AS state,
           latitude, longitude, result, property_details_url AS listing_url,
           rent_payment AS medican_rent_payment, mortgage_payment AS median_mortgage_payment,
           median_income, median_age
    FROM history h LEFT JOIN ({{combined_medians}}) USING (postcode)
), mart_sizes AS (
    SELECT 'listing_count' AS mart, count(*) AS row_count, sum(listing_count) AS total
    FROM listing_count
    UNION ALL SELECT 'agencies', count(*), sum(property_count) FROM agencies
    UNION ALL SELECT 'status_results', count(*), sum(count) FROM status_results
    UNION ALL SELECT 'average_price', count(*), sum(count) FROM average_price
    UNION ALL SELECT 'property_performance', count(*), sum(count) FROM property_performance
    UNION ALL SELECT 'property_details', count(*), count(median_age) FROM property_details
)
