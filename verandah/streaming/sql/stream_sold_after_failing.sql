WITH records AS ({{records_on_time}})
SELECT property_details_url, u.execution_time AS unsold_at, s.execution_time AS sold_at,
       s.price AS sold_price
FROM records s JOIN records u USING (property_details_url)
WHERE s.sold AND NOT u.sold
  AND s.execution_time > u.execution_time
  AND s.execution_time <= u.execution_time + INTERVAL 60 DAYS
QUALIFY row_number() OVER (
    PARTITION BY property_details_url ORDER BY sold_at, s.record_id, unsold_at DESC) = 1
