SELECT agency_number AS agency_id,
       last(trim(r.agency_name, ' ') ORDER BY execution_time, record_id)
           FILTER (trim(r.agency_name, ' ') <> '') AS agency_name,
       last(trim(r.agency_profile_page_url, ' ') ORDER BY execution_time, record_id)
           FILTER (trim(r.agency_profile_page_url, ' ') <> '') AS agency_profile_page_url,
       count(DISTINCT nullif(lower(trim(r.agency_name, ' ')), '')) AS name_count,
       count(DISTINCT property_details_url) AS listing_count,
       min(execution_time) AS first_seen, max(execution_time) AS last_seen
FROM ({{feed_records}}) r
WHERE agency_number IS NOT NULL
GROUP BY agency_number
