WITH records AS (
    SELECT DISTINCT record_id,
           execution_time::DATE AS fetch_date,
           isoyear(execution_time)::INTEGER AS iso_year,
           weekofyear(execution_time)::INTEGER AS week_of_year,
           make_date(iso_year, 1, 1) + 7 * (week_of_year - 1) AS earliest
    FROM listing_feed
)
SELECT * EXCLUDE (earliest),
       (earliest + (7 - isodow(earliest))::INTEGER)::VARCHAR AS reporting_sunday
FROM records
