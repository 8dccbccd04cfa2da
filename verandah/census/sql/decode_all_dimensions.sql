WITH messages AS ({{response_messages}}), pieces AS (
    SELECT *, unnest(list) AS piece, generate_subscripts(list, 1) - 1 AS dimension_position
    FROM (SELECT *, string_split(observation_key, ':') AS list FROM ({{message_observations}}))
)
SELECT p.message AS response_id, observation_key, c.dimension_position, dimension_id, code_id,
       label, value
FROM pieces p
JOIN ({{message_codes}}) c
  ON c.message = p.message AND c.dimension_position = p.dimension_position
 AND c.code_index = TRY_CAST(piece AS INTEGER)
WHERE regexp_full_match(piece, '[0-9]+') AND len(list) = dimension_count
QUALIFY count(*) OVER (PARTITION BY p.message, observation_key) = dimension_count
