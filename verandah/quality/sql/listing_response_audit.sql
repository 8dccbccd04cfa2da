WITH parsed AS (
    SELECT *, CASE WHEN NOT json_valid(body) THEN NULL
                   WHEN json_type(body) = 'ARRAY' THEN json_type(body, '$[*]') END AS kinds
    FROM listing_responses
)
SELECT response_id, city, fetched_at,
       trim(city, ' ') IN ('Sydney', 'Melbourne', 'Adelaide') AS known_city,
       CASE WHEN body IS NULL THEN 'no_answer'
            WHEN kinds IS NULL THEN 'not_an_array'
            WHEN len(kinds) = 0 THEN 'empty'
            ELSE 'usable' END AS status,
       coalesce(len([kind FOR kind IN kinds IF kind = 'OBJECT']), 0)::INTEGER AS record_count,
       coalesce(len(kinds), 0)::INTEGER - record_count AS skipped_count
FROM parsed
