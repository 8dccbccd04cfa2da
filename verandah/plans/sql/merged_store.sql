-- The stored listings after merging the table `source`.
SELECT coalesce(s.property_details_url, t.property_details_url) AS property_details_url,
       coalesce(s.result, t.result) AS result,
       coalesce(s.week_start, t.week_start) AS week_start,
       CASE WHEN t.record_id IS NULL THEN 'inserted'
            WHEN s.record_id IS NULL THEN 'kept'
            ELSE 'updated' END AS action,
       coalesce(s.record_id, t.record_id) AS record_id,
       coalesce(s.execution_time, t.execution_time) AS execution_time,
       coalesce(s.postcode, t.postcode) AS postcode,
       if(action = 'kept', t.price, s.price) AS price,
       if(action = 'kept', t.agency_id, s.agency_number) AS agency_id,
       if(action = 'kept', t.latitude, s.latitude) AS latitude,
       if(action = 'kept', t.longitude, s.longitude) AS longitude
FROM ({{stored_listings}}) t
FULL JOIN source s
  ON s.property_details_url IS NOT DISTINCT FROM t.property_details_url
 AND s.result IS NOT DISTINCT FROM t.result
 AND s.week_start = t.week_start
