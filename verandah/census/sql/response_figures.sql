WITH messages AS ({{response_messages}})
SELECT metric, state, postcode, max(value) AS value, response_id, fetched_at
FROM ({{sound_observations}})
GROUP BY ALL
