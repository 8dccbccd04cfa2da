WITH agencies AS (
    SELECT upper(trim(state, ' ')) AS state,
           date_trunc('quarter', sale_date)::DATE AS quarter_start,
           upper(trim(agency_name, ' ')) AS agency_name,
           count(*) AS sale_count, avg(price) AS mean_price
    FROM ({{sales}})
    WHERE trim(state, ' ') <> '' AND trim(agency_name, ' ') <> ''
    GROUP BY 1, 2, 3
)
SELECT *,
       (rank() OVER (PARTITION BY state, quarter_start ORDER BY sale_count DESC))::INTEGER
           AS agency_rank,
       sale_count / sum(sale_count) OVER (PARTITION BY state, quarter_start) AS share
FROM agencies
QUALIFY agency_rank <= 10
