WITH medians AS (
    SELECT postcode, count(*) AS sale_count, median(price) AS median_price
    FROM ({{sales}})
    WHERE postcode IS NOT NULL
    GROUP BY postcode
)
SELECT medians.*,
       median_price / nullif(52 * median_income, 0) AS price_to_income,
       52 * rent_payment / median_price AS gross_yield,
       12 * mortgage_payment / nullif(52 * median_income, 0) AS mortgage_burden,
       1000 * sale_count / nullif(households, 0) AS sales_per_1000_households
FROM medians LEFT JOIN ({{postcode_figures}}) USING (postcode)
