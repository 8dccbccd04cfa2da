SELECT * FROM ({{response_figures}})
QUALIFY row_number() OVER (
    PARTITION BY metric, state, postcode ORDER BY fetched_at DESC, response_id DESC) = 1
