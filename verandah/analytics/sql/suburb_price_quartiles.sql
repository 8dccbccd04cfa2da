SELECT state, suburb, property_type, count(*) AS sale_count,
       quantile_cont(price, 0.25) AS lower_quartile,
       quantile_cont(price, 0.5) AS median_price,
       quantile_cont(price, 0.75) AS upper_quartile
FROM ({{coded_sales}})
GROUP BY ALL
