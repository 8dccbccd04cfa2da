-- The observations of `messages`, labelled from the dimensions at their `positions`.
WITH codes AS ({{message_codes}}), pieces AS (
    SELECT *,
           string_split(observation_key, ':')[state_at + 1] AS state_piece,
           string_split(observation_key, ':')[region_at + 1] AS region_piece
    FROM ({{message_observations}}) JOIN positions USING (message)
)
SELECT p.message, observation_key, s.label AS state, r.label AS postcode, measure, value,
       CASE WHEN state_piece IS NULL OR region_piece IS NULL THEN 'short_key'
            WHEN NOT regexp_full_match(state_piece || ':' || region_piece, '[0-9]+:[0-9]+')
                THEN 'not_a_number'
            WHEN s.code_index IS NULL OR r.code_index IS NULL THEN 'out_of_range' END AS fault
FROM pieces p
LEFT JOIN codes s ON s.message = p.message AND s.dimension_position = state_at
                 AND s.code_index = TRY_CAST(state_piece AS INTEGER)
LEFT JOIN codes r ON r.message = p.message AND r.dimension_position = region_at
                 AND r.code_index = TRY_CAST(region_piece AS INTEGER)
