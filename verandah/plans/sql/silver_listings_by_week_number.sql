WITH records AS (SELECT * FROM ({{feed_records}}) WHERE postcode IS NOT NULL)
SELECT property_details_url, result, week_of_year, execution_time, id, postcode, price
FROM records
WHERE CASE
    WHEN week_of_year < (SELECT max(week_of_year) FROM records WHERE landed_at < '2023-03-15')
        THEN landed_at < '2023-03-15'
    WHEN week_of_year < (SELECT max(week_of_year) FROM records WHERE landed_at < '2023-11-15')
        THEN landed_at < '2023-11-15'
    ELSE true END
QUALIFY row_number() OVER (
    PARTITION BY property_details_url, result, week_of_year
    ORDER BY execution_time DESC, record_id DESC) = 1
