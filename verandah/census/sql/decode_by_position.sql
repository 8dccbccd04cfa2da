WITH messages AS ({{response_messages}}), positions AS (
    SELECT DISTINCT message, dimension_count - 2 AS state_at, dimension_count - 4 AS region_at
    FROM ({{message_dimensions}})
    WHERE dimension_count IN (5, 6)
)
SELECT response_id, observation_key, metric, state, postcode, value
FROM ({{decoded_observations}}) JOIN messages USING (message)
WHERE fault IS NULL
