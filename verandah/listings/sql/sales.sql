SELECT *, execution_time::DATE AS sale_date
FROM ({{feed_records}})
WHERE property_details_url IS NOT NULL
QUALIFY sold AND price > 0 AND row_number() OVER (
    PARTITION BY property_details_url ORDER BY execution_time DESC, record_id DESC) = 1
