-- Every census response, with a `document` if its body is a message.
SELECT response_id AS message, response_id, metric, fetched_at,
       CASE WHEN NOT json_valid(body) THEN NULL
            WHEN json_type(body, '$.data') = 'OBJECT' THEN body::JSON END AS document
FROM census_responses
