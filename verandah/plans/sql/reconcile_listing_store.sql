WITH have AS (
    SELECT property_details_url, result, week_start, count(*) AS stored_rows,
           any_value(row({{home_columns}},
                         agency_id, agency_name, agency_profile_page_url, agent)) AS fields
    FROM ({{stored_listings}})
    GROUP BY ALL
), want AS (
    SELECT *, row({{home_columns}},
                  agency_number, agency_name, agency_profile_page_url, agent) AS fields
    FROM ({{weekly_history}})
)
SELECT coalesce(h.property_details_url, w.property_details_url) AS property_details_url,
       coalesce(h.result, w.result) AS result,
       coalesce(h.week_start, w.week_start) AS week_start,
       CASE WHEN h.week_start IS NULL THEN 'missing'
            WHEN w.week_start IS NULL THEN 'extra'
            WHEN h.stored_rows > 1 THEN 'repeated'
            WHEN h.fields IS DISTINCT FROM w.fields THEN 'changed' END AS status,
       coalesce(h.stored_rows, 0) AS stored_rows
FROM have h
FULL JOIN want w
  ON h.property_details_url IS NOT DISTINCT FROM w.property_details_url
 AND h.result IS NOT DISTINCT FROM w.result
 AND h.week_start = w.week_start
WHERE status IS NOT NULL
