WITH banded AS (
    SELECT postcode, median_income,
           (1 + 10 * (rank() OVER (ORDER BY median_income) - 1) // count(*) OVER ())::INTEGER
               AS decile
    FROM ({{postcode_figures}})
    WHERE median_income > 0
)
SELECT decile, count(DISTINCT postcode) AS postcode_count,
       min(median_income) AS min_income, max(median_income) AS max_income,
       count(price) AS sale_count, median(price) AS median_price
FROM banded LEFT JOIN ({{sales}}) USING (postcode)
GROUP BY decile
