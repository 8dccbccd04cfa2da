-- The observations of the table `messages`.
SELECT message, observation_key,
       CASE WHEN regexp_full_match(entry ->> '$[0]', '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN entry ->> '$[0]' END AS measure,
       measure::DOUBLE AS value
FROM (
    SELECT message,
           unnest(json_keys(document, '$.data.dataSets[0].observations')) AS observation_key,
           unnest(json_extract(document, '$.data.dataSets[0].observations.*')) AS entry
    FROM messages
)
