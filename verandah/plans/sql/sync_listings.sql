WITH arrays AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS list
    FROM listing_responses
), elements AS (
    SELECT response_id, city, fetched_at, unnest(list) AS payload,
           (generate_subscripts(list, 1) - 1)::INTEGER AS element_index
    FROM arrays
)
SELECT response_id, element_index, trim(city, ' ') AS city, fetched_at AS execution_time,
       {{payload_columns}}
FROM elements
WHERE json_type(payload) = 'OBJECT'
