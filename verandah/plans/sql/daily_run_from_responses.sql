WITH history AS (
    SELECT * FROM ({{sync_listings}})
    WHERE postcode IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY property_details_url, result, date_trunc('week', execution_time)
        ORDER BY execution_time DESC, response_id DESC, element_index DESC) = 1
), messages AS (
    SELECT * FROM ({{response_messages}})
    WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY fetched_at DESC, response_id DESC) = 1
), census AS (
    SELECT metric, state, postcode, TRY_CAST(trunc(value) AS BIGINT) AS value
    FROM ({{sound_observations}})
), {{marts}}
SELECT * FROM property_details
