SELECT record_id, property_details_url, result, week_start,
       max(week_start) OVER (
           ORDER BY landed_at::DATE
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark,
       (landed_at::DATE - execution_time::DATE)::INTEGER AS days_late,
       row_number() OVER (
           PARTITION BY property_details_url, result, week_start
           ORDER BY execution_time DESC, record_id DESC) = 1 AS would_win
FROM (SELECT DISTINCT * FROM ({{feed_records}}) WHERE postcode IS NOT NULL)
QUALIFY week_start < mark
