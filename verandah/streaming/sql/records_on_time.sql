SELECT DISTINCT * FROM ({{feed_records}})
WHERE landed_at BETWEEN execution_time AND execution_time + INTERVAL 168 HOURS
