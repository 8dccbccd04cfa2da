WITH placed AS (
    SELECT * REPLACE (upper(trim(state, ' ')) AS state, upper(trim(suburb, ' ')) AS suburb),
           year(sale_date)::INTEGER AS sale_year
    FROM ({{sales}})
)
SELECT state, suburb, sale_year,
       (row_number() OVER (PARTITION BY state, suburb, sale_year
                           ORDER BY price DESC, property_details_url))::INTEGER AS price_rank,
       property_details_url, price, property_type, bedrooms
FROM placed
WHERE state <> '' AND suburb <> ''
QUALIFY price_rank <= 5
