WITH steps AS (
    SELECT property_details_url, lag(result) OVER listing AS from_result, result AS to_result,
           execution_time::DATE - lag(execution_time::DATE) OVER listing AS days
    FROM ({{sightings}})
    WHERE result IS NOT NULL
    WINDOW listing AS (PARTITION BY property_details_url ORDER BY execution_time, record_id)
)
SELECT from_result, to_result, count(*) AS transitions,
       count(DISTINCT property_details_url) AS listings, avg(days) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_result) AS share
FROM steps
WHERE from_result <> to_result
GROUP BY from_result, to_result
