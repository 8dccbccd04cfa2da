WITH located AS ({{located_sales}}), pairs AS (
    SELECT s.property_details_url, c.property_details_url AS comparable_url,
           c.price AS comparable_price,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(c.latitude - s.latitude) / 2) ^ 2
               + cos(radians(s.latitude)) * cos(radians(c.latitude))
                 * sin(radians(c.longitude - s.longitude) / 2) ^ 2))))::INTEGER AS distance_m
    FROM located s JOIN located c USING (property_type, bedrooms)
    WHERE s.sale_date - c.sale_date BETWEEN 1 AND 180
)
SELECT property_details_url,
       (row_number() OVER (PARTITION BY property_details_url
                           ORDER BY distance_m, comparable_url))::INTEGER AS nearness,
       comparable_url, comparable_price, distance_m
FROM pairs
WHERE distance_m <= 2000
QUALIFY nearness <= 3
