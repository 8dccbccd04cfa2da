WITH records AS (SELECT * FROM ({{feed_records}}) WHERE postcode IS NOT NULL), loaded AS (
    SELECT * FROM records
    WHERE landed_at < '2023-11-15' OR week_start >= (
        SELECT coalesce(max(week_start), '-infinity') FROM records WHERE landed_at < '2023-11-15')
), history AS (SELECT * FROM loaded {{current_of_week}}), census AS ({{bronze_census}}), {{marts}}
SELECT * FROM listing_count
