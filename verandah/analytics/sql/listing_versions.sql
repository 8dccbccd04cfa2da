WITH changes AS (
    SELECT *, row(result, price) IS DISTINCT FROM lag(row(result, price)) OVER (
                  PARTITION BY property_details_url ORDER BY execution_time, record_id) AS changed
    FROM ({{sightings}})
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (
                  PARTITION BY property_details_url ORDER BY execution_time, record_id
              ))::INTEGER AS version
    FROM changes
)
SELECT property_details_url, version, result, price, min(execution_time) AS valid_from,
       lead(min(execution_time)) OVER (
           PARTITION BY property_details_url ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY property_details_url, version, result, price
