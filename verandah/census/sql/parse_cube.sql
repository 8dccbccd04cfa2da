WITH parts AS (
    SELECT *, json_extract(document, '$.data.structure.dimensions.observation[*]') AS dimensions
    FROM ({{response_messages}})
)
SELECT response_id, metric, document IS NOT NULL AS is_message,
       document ->> '$.meta.id' AS message_id,
       document ->> '$.data.structure.name' AS title,
       len(json_extract(document, '$.data.dataSets[*]'))::INTEGER AS data_set_count,
       len(dimensions)::INTEGER AS dimension_count,
       CASE WHEN is_message
            THEN coalesce(array_to_string([(d ->> 'id') FOR d IN dimensions], ','), '')
            END AS dimension_ids,
       len(json_extract(document, '$.data.dataSets[0].observations.*')) AS observation_count
FROM parts
