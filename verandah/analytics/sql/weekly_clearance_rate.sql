WITH weeks AS (
    SELECT upper(trim(state, ' ')) AS state, week_start,
           count(DISTINCT property_details_url) AS reported,
           count(DISTINCT property_details_url) FILTER (h.sold) AS sold
    FROM ({{weekly_history}}) h
    WHERE identifier IS NOT NULL AND state IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, sold / reported AS clearance_rate,
       sum(sold) OVER four_weeks / sum(reported) OVER four_weeks AS four_week_rate
FROM weeks
WINDOW four_weeks AS (PARTITION BY state ORDER BY week_start
                      RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW)
