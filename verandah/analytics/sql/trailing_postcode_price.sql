SELECT property_details_url, postcode, sale_date, price,
       count(*) OVER earlier AS prior_count,
       avg(price) OVER earlier AS prior_mean,
       price / prior_mean AS price_ratio
FROM ({{sales}})
WHERE postcode IS NOT NULL
WINDOW earlier AS (PARTITION BY postcode ORDER BY sale_date
                   RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
