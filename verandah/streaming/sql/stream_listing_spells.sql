WITH gaps AS (
    SELECT *, execution_time > INTERVAL 240 HOURS + lag(execution_time) OVER (
                  PARTITION BY property_details_url ORDER BY execution_time) AS opens
    FROM ({{records_on_time}})
    WHERE property_details_url IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
                  PARTITION BY property_details_url ORDER BY execution_time) AS spell
    FROM gaps
)
SELECT property_details_url, min(execution_time) AS spell_start, max(execution_time) AS spell_end,
       count(*) AS sightings, max(price) AS max_price
FROM numbered
GROUP BY property_details_url, spell
