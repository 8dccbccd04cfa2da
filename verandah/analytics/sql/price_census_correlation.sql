WITH figures AS (
    SELECT postcode, metric, avg(value) AS figure
    FROM ({{bronze_census}})
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT state, metric, count(*) AS pair_count,
       CASE WHEN count(DISTINCT figure) > 1 AND count(DISTINCT price) > 1
            THEN corr(figure, ln(price)) END AS correlation
FROM ({{coded_sales}}) JOIN figures USING (postcode)
WHERE state IS NOT NULL
GROUP BY state, metric
