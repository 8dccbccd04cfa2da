-- The dimensions of the table `messages`.
SELECT message, len(list) AS dimension_count,
       (generate_subscripts(list, 1) - 1)::INTEGER AS dimension_position,
       unnest(list) ->> 'id' AS dimension_id,
       json_extract(unnest(list), '$.values[*]') AS codes
FROM (
    SELECT message, json_extract(document, '$.data.structure.dimensions.observation[*]') AS list
    FROM messages
)
