WITH placed AS (
    SELECT floor(latitude * 100)::INTEGER AS cell_y, floor(longitude * 100)::INTEGER AS cell_x,
           price
    FROM ({{located_sales}})
), cells AS (
    SELECT cell_y, cell_x, count(*) AS sale_count, median(price) AS median_price
    FROM placed
    GROUP BY ALL
)
SELECT c.*, count(*) AS area_count, avg(price) AS area_mean_price
FROM cells c
JOIN placed p ON p.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1
             AND p.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1
GROUP BY ALL
