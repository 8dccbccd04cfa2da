WITH messages AS ({{response_messages}})
SELECT response_id, observation_key, metric, state, postcode, value FROM ({{sound_observations}})
