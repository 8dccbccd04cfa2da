SELECT (3 - grouping(state) - grouping(suburb) - grouping(property_type))::INTEGER AS depth,
       state, suburb, property_type, count(*) AS sale_count, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM ({{coded_sales}})
GROUP BY ROLLUP (state, suburb, property_type)
HAVING count(*) > 0
