WITH history AS ({{weekly_history}}), landed AS ({{bronze_census}}), messages AS (
    SELECT * FROM ({{response_messages}})
    WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY fetched_at DESC, response_id DESC) = 1
), census AS (
    SELECT metric, state, postcode, TRY_CAST(trunc(value) AS BIGINT) AS value
    FROM ({{sound_observations}})
    UNION ALL
    SELECT metric, state, postcode, value FROM landed ANTI JOIN messages USING (metric)
), earlier AS (
    WITH census AS (SELECT * FROM landed)
    SELECT * EXCLUDE (state, state_abbr) FROM ({{combined_medians}})
), later AS (
    SELECT * EXCLUDE (state, state_abbr) FROM ({{combined_medians}})
), differences AS (
    (SELECT * FROM earlier EXCEPT ALL SELECT * FROM later)
    UNION ALL (SELECT * FROM later EXCEPT ALL SELECT * FROM earlier)
), {{marts}}
SELECT *, EXISTS (SELECT 1 FROM differences d WHERE d.postcode = p.postcode) AS restated
FROM property_details p
