WITH sets AS (
    SELECT DISTINCT lower(trim(city, ' ')) AS city, property_details_url AS url, week_start
    FROM ({{sightings}})
), this_week AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY city, url) AS is_new FROM sets
), last_week AS (
    SELECT city, url, week_start + 7 AS week_start, true AS was_listed FROM sets
)
SELECT city, week_start, count(is_new) AS listed,
       count(*) FILTER (is_new) AS added,
       count(*) FILTER (NOT is_new AND was_listed IS NULL) AS returned,
       count(is_new) FILTER (was_listed) AS continuing,
       count(*) FILTER (is_new IS NULL) AS gone
FROM this_week FULL JOIN last_week USING (city, url, week_start)
GROUP BY city, week_start
