SELECT metric, state, postcode, response_id, fetched_at,
       lag(fetched_at) OVER cell AS previous_fetched_at,
       lag(value) OVER cell AS old_value,
       value AS new_value
FROM ({{response_figures}})
WINDOW cell AS (PARTITION BY metric, state, postcode ORDER BY fetched_at, response_id)
QUALIFY previous_fetched_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
