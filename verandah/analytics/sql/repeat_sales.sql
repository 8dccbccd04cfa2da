SELECT property_details_url, sale_date, price,
       lag(property_details_url) OVER home AS previous_url,
       lag(sale_date) OVER home AS previous_date,
       lag(price) OVER home AS previous_price,
       (sale_date - previous_date)::INTEGER AS days_held,
       price / previous_price AS price_ratio
FROM (SELECT *, {{address}} AS address FROM ({{sales}}))
WHERE address IS NOT NULL
WINDOW home AS (PARTITION BY address ORDER BY execution_time, record_id)
QUALIFY previous_url IS NOT NULL
