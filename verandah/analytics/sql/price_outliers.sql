SELECT property_details_url, postcode, property_type, price,
       count(*) OVER peers AS peer_count,
       median(price) OVER peers AS median_price,
       CASE WHEN price > 5 * median_price THEN 'high'
            WHEN price < median_price / 5 THEN 'low' END AS direction
FROM ({{sales}})
WHERE postcode IS NOT NULL AND property_type IS NOT NULL
WINDOW peers AS (PARTITION BY postcode, property_type)
QUALIFY peer_count >= 5 AND direction IS NOT NULL
