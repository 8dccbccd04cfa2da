SELECT week_start, count(*) AS landed_rows, count(DISTINCT record_id) AS distinct_records,
       count(postcode) AS rows_with_postcode,
       count(DISTINCT [property_details_url, result]) FILTER (postcode IS NOT NULL) AS kept_rows,
       landed_rows - rows_with_postcode AS dropped_rows,
       rows_with_postcode - kept_rows AS superseded_rows
FROM ({{feed_records}})
GROUP BY week_start
