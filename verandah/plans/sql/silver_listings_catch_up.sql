WITH source AS (
    SELECT * FROM ({{weekly_history}})
    WHERE week_start >= (SELECT coalesce(max(week_start), '-infinity') FROM ({{stored_listings}}))
)
SELECT * EXCLUDE (latitude, longitude) FROM ({{merged_store}})
