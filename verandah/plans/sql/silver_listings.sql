-- A week keeps what the last run that reached it saw. A run reaches the weeks from the newest one
-- that the run before it saw.
WITH records AS (SELECT * FROM ({{feed_records}}) WHERE postcode IS NOT NULL), loaded AS (
    SELECT * FROM records
    WHERE CASE
        WHEN week_start < (SELECT max(week_start) FROM records WHERE landed_at < '2023-03-15')
            THEN landed_at < '2023-03-15'
        WHEN week_start < (SELECT max(week_start) FROM records WHERE landed_at < '2023-11-15')
            THEN landed_at < '2023-11-15'
        ELSE true END
)
SELECT {{silver_columns}} FROM loaded
{{current_of_week}}
