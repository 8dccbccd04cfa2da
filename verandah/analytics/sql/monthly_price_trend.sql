WITH months AS (
    SELECT state, property_type, date_trunc('month', sale_date)::DATE AS month_start,
           count(*) AS sale_count, median(price) AS median_price
    FROM ({{coded_sales}})
    GROUP BY ALL
)
SELECT m.*,
       m.median_price / max(o.median_price)
           FILTER (o.month_start + INTERVAL 1 MONTH = m.month_start) AS month_ratio,
       m.median_price / max(o.median_price)
           FILTER (o.month_start + INTERVAL 1 YEAR = m.month_start) AS year_ratio
FROM months m
JOIN months o ON o.state IS NOT DISTINCT FROM m.state
             AND o.property_type IS NOT DISTINCT FROM m.property_type
GROUP BY m.state, m.property_type, m.month_start, m.sale_count, m.median_price
