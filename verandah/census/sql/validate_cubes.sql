WITH messages AS ({{response_messages}}), positions AS ({{named_positions}}), responses AS (
    SELECT message, response_id, metric,
           CASE WHEN document IS NULL THEN 'unreadable'
                WHEN len(json_extract(document, '$.data.dataSets[0].observations.*')) = 0
                    THEN 'no_observations'
                WHEN state_at IS NULL OR region_at IS NULL THEN 'missing_dimension' END AS reason
    FROM messages LEFT JOIN positions USING (message)
)
SELECT response_id, NULL::VARCHAR AS observation_key, metric, reason
FROM responses
WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, observation_key, metric, fault
FROM ({{decoded_observations}}) JOIN responses USING (message)
WHERE reason IS NULL AND fault IS NOT NULL
