WITH messages AS ({{response_messages}})
SELECT response_id, observation_key, metric, value
FROM ({{message_observations}}) JOIN messages USING (message)
