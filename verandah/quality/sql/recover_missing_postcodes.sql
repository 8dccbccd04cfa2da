WITH records AS (
    SELECT DISTINCT record_id, property_details_url, postcode,
           nullif(lower(trim(state, ' ')), '') AS state,
           nullif(lower(trim(suburb, ' ')), '') AS suburb
    FROM listing_feed
), winners AS (
    SELECT state, suburb, postcode AS proposed_postcode, count(*) AS votes,
           count(*) / sum(count(*)) OVER (PARTITION BY state, suburb) AS vote_share
    FROM records
    WHERE regexp_full_match(postcode, '[0-9]{4}')
    GROUP BY state, suburb, postcode
    QUALIFY row_number() OVER (PARTITION BY state, suburb ORDER BY count(*) DESC, postcode) = 1
)
SELECT record_id, property_details_url, proposed_postcode, votes, vote_share
FROM records LEFT JOIN winners USING (state, suburb)
WHERE postcode IS NULL
